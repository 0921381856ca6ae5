"""Quality rules on lines that repeat across the documents of one host.

Every line is normalised and hashed, and the distinct documents that hold it are counted per host.
Lines above the limits (menus, footers, licence notes) are removed; a document of which little is left
is rejected. Everything is DataFrame functions; no row leaves the JVM.

Copies of one document share all their lines without any being boilerplate, so a group of exact or near copies counts
as one document. What tells pages from copies is their own text: lines that resemble no line of another document. A page
around a long footer has some, a lightly edited copy has next to none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourwise.llm.common import OTHER_SPACES, small, upper_case, words_of
from tourwise.sources.sinks import written

SYMBOLS = "#*$%&|<>"
#: Looks of a line: the window hashes nearest to these marks, which lie evenly among all hashes. Lines that share one are alike.
MARKS = [(k << 61) - (1 << 63) for k in range(8)]
#: Share of a document's characters below which text of its own is taken for the edits of a copy, unless there are long lines
#: without any likeness. Light edits leave a long line some, so a smaller share and a paragraph's worth of characters suffice there.
OWN_SHARE, OWN_LINES_SHARE, OWN_LINES_CHARS = 0.05, 0.01, 120
LONG_LINE = 60
#: Low bits of a window's key that hold its position: room for more words than a text can have.
POSITION_BITS = 31
POSITION_MASK = (1 << POSITION_BITS) - 1


def _normal(line: Column) -> Column:
    return upper_case(F.regexp_replace(F.btrim(line, F.lit(" " + OTHER_SPACES)), "[0-9]+", "0"))


def line_hash(line: Column) -> Column:
    """Hash of a line in upper case, without outer white space and with every number read as 0."""
    return F.xxhash64(_normal(line))


def _with(value: Column, of) -> Column:
    """``of(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), of), F.lit(0))


def _looks(normal: Column) -> Column:
    """Hashes of some three-word windows of a normalised line, most of which survive light edits."""
    windows = lambda words: F.when(F.size(words) < 3, F.array(F.xxhash64(normal))).otherwise(F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))))
    nearest = lambda hashes, mark: F.array_min(F.transform(hashes, lambda h: h.bitwiseXOR(F.lit(mark)))).bitwiseXOR(F.lit(mark))
    some = lambda hashes: F.array_distinct(F.array(*(nearest(hashes, mark) for mark in MARKS)))
    return _with(words_of(normal), lambda words: _with(windows(words), some))


def has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(" " + OTHER_SPACES)) != ""


def _beside(items: Column, i: Column, same) -> Column:
    """Whether ``same`` holds between item ``i`` of a sorted array and one of its neighbours."""
    here = F.get(items, i)
    return F.coalesce(same(here, F.get(items, i + 1)), F.lit(False)) | F.coalesce(same(here, F.get(items, i - 1)), F.lit(False))


def text_statistics(frame: DataFrame) -> DataFrame:
    """Add what the rules need to know of column ``text`` to ``frame``, in one pass over the words.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``; ``n_dup_lines``, lines with a word
    that equal an earlier line; ``n_repeat_words``, words within three-word windows that occur twice or
    more; ``lines``, hash, length (``chars``) and ``looks`` of each line with a word.
    Null texts count as empty. ``frame`` must not have columns of these names.
    """
    columns = frame.columns
    frame = frame.withColumn("words", words_of(F.col("text")))
    # Per three-word window its hash and, in the low bits, its position.
    key = lambda word, i: (F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))
                           .bitwiseAND(F.lit(~POSITION_MASK)).bitwiseOR(i.cast("long")))
    keys = F.slice(F.transform("words", key), F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))
    frame = frame.withColumn("keys", F.sort_array(keys))
    # Windows with equal hashes are candidates; comparing their words makes the count exact.
    same_hash = lambda a, b: F.shiftright(a, POSITION_BITS) == F.shiftright(b, POSITION_BITS)
    near = F.filter("keys", lambda _, i: _beside(F.col("keys"), i, same_hash))
    frame = frame.withColumn("near", near)
    at = lambda key: key.bitwiseAND(F.lit(POSITION_MASK)).cast("int")
    window = lambda key: F.struct(F.concat_ws(" ", *(F.get("words", at(key) + k) for k in range(3))).alias("window"), at(key).alias("at"))
    frame = frame.withColumn("near", F.sort_array(F.transform("near", window)))
    same_words = lambda a, b: a["window"] == b["window"]
    frame = frame.withColumn("near", F.filter("near", lambda _, i: _beside(F.col("near"), i, same_words)))
    frame = frame.withColumn("near", F.sort_array(F.transform("near", lambda x: x["at"])))
    covered = F.transform("near", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("near", i + 1) - at, F.lit(3))))
    text = F.coalesce("text", F.lit(""))
    frame = frame.withColumn("with_word", F.filter(F.split(text, "\n"), has_word))
    described = lambda line: _with(_normal(line), lambda normal: F.struct(
        F.xxhash64(normal).alias("line"), F.length(line).alias("chars"), _looks(normal).alias("looks")))
    statistics = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(reduce(lambda t, c: F.replace(t, F.lit(c)), SYMBOLS, text))).cast("long").alias("n_symbols"),
        (F.size("with_word") - F.size(F.array_distinct("with_word"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_repeat_words"),
        F.transform("with_word", described).alias("lines"),
    )
    # As the row of an inline table, so that a later filter isn't moved below and rewritten in terms of the text. The outer
    # form adds no filter on the table's size, which would compute everything twice.
    return frame.select(*columns, F.inline_outer(F.array(statistics)))


def _of_host(hashed: Column) -> Column:
    return F.xxhash64("host", hashed)


def copy_groups(texts: DataFrame) -> DataFrame:
    """``row`` and ``group`` of the documents without text of their own: exact and near copies, each group under one number.

    A group is known by the rarest lines of its documents, because what else they hold is on other pages too. Of those lines
    the most widespread names the group; a document in which that one was edited gets the name through the others.
    """
    looks = F.array_distinct(F.flatten(F.transform("lines", lambda x: x["looks"])))
    shared = written(texts.select("host", F.explode(looks).alias("look")).groupBy(_of_host(F.col("look")).alias("look"))
                     .agg(F.count("*").alias("n")).where("n > 1"), "shared-looks")
    in_long = lambda chars: F.when(chars >= LONG_LINE, chars).otherwise(0)
    chars_of = lambda of: F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + of(x["chars"]))
    lines = (texts.select("row", "host", chars_of(lambda chars: chars).alias("total"), chars_of(in_long).alias("in_long"), F.posexplode("lines").alias("at", "x"))
             .select("row", "total", "in_long", "at", "x.chars", "host", F.explode("x.looks").alias("look")).withColumn("look", _of_host(F.col("look"))).drop("host")
             .join(small(shared), "look")
             # One shuffle by document serves this sum per line and the one per document.
             .repartition("row")
             .groupBy("row", "total", "in_long", "at", "chars").agg(F.max(F.struct("n", "look")).alias("best"), F.collect_list("look").alias("looks")))
    docs = lines.groupBy("row", "total", "in_long").agg(F.sort_array(F.collect_list(F.struct("best.n", "best.look", "chars", "looks"))).alias("lines"), F.sum("chars").alias("shared"), F.sum(in_long(F.col("chars"))).alias("shared_in_long"))
    own_lines = F.col("in_long") - F.col("shared_in_long") >= F.greatest(F.lit(OWN_LINES_CHARS), OWN_LINES_SHARE * F.col("total"))
    # How many documents share the rarest lines, of which there must be more than edits leave.
    start = F.struct((F.col("total") - F.col("shared")).alias("chars"), F.lit(0).cast("long").alias("n"))
    rarest = F.aggregate("lines", start, lambda a, x: F.struct(
        (a["chars"] + x["chars"]).alias("chars"), F.when(a["chars"] < OWN_SHARE * F.col("total"), x["n"]).otherwise(a["n"]).alias("n")))["n"]
    of_group = _with(rarest, lambda most: F.when((most > 0) & ~own_lines, F.filter("lines", lambda x: x["n"] <= 2 * most)))
    docs = written(docs.select("row", of_group.alias("lines")), "copies").where("lines is not null")
    docs = docs.select("row", F.array_max("lines").alias("top"), F.flatten("lines.looks").alias("looks"))
    names = docs.select("top", F.explode("looks").alias("look")).groupBy("look").agg(F.max(F.struct("top.n", "top.look"))["look"].alias("name")).where("look <> name")
    return (docs.select("row", "top.look").join(small(written(names, "copy-names")), "look", "left")
            .select("row", F.coalesce("name", "look").alias("group")))


def frequent_lines(texts: DataFrame, min_docs: int = 10) -> DataFrame:
    """The lines that ``min_docs`` different documents of a host hold, as hashes of host and line in column ``key``.

    ``texts`` has a ``host``, a unique number ``row`` and the columns of :func:`text_statistics`. A group of copies counts as
    one document. Documents without a host form a host of their own (null).
    """
    groups = written(copy_groups(texts), "copy-groups")
    return (texts.select("row", "host", F.array_distinct("lines.line").alias("lines")).join(groups, "row", "left")
            .select("host", F.coalesce("group", F.xxhash64("row")).alias("group"), F.explode("lines").alias("line"))
            # First per group, then per line: both sums start before their shuffle.
            .groupBy(_of_host(F.col("line")).alias("key"), "group").agg(F.count("*"))
            .groupBy("key").agg(F.count("*").alias("different")).where(F.col("different") >= min_docs).select("key"))


def apply_line_rules(docs: DataFrame, host: str = "source", text: str = "text", carry: list[str] | None = None,
                     min_docs: int = 10, min_left: float = 0.3) -> DataFrame:
    """Judge every document by its own statistics and by what frequent lines leave of it.

    Returns one row per row of ``docs``: ``doc``, a struct of its columns (those in ``carry``, or all), so that no name can
    clash; the counts of :func:`text_statistics`; ``frequent``, the hashes of those of its lines that are frequent in its host; ``left_chars``, the
    characters of other lines; ``base_failed``: fewer than 50 words, or more than half of them in repeated
    windows; ``kept``: not failed, and at least ``min_left`` of the characters left. Null and empty texts have no words and fail.
    """
    doc = F.struct(*(F.col(f"`{c}`") for c in carry or docs.columns))
    rows = text_statistics(docs.select(doc.alias("doc"), F.col(text).alias("text"), F.col(host).alias("host"))).drop("text")
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    rows = written(rows, "text-statistics")
    found = small(written(frequent_lines(rows, min_docs), "frequent-lines"))
    # Only sums of the lines go on: with their hashes and looks, the rows would be several times as large in the next shuffle.
    lines = F.explode(F.arrays_zip(F.col("lines.line").alias("line"), F.col("lines.chars").alias("chars"))).alias("x")
    held = (rows.select("row", "host", lines).select("row", "x.chars", "x.line", _of_host(F.col("x.line")).alias("key"))
            .join(found, "key").groupBy("row").agg(F.collect_set("line").alias("frequent"), F.sum("chars").alias("frequent_chars")))
    total = F.aggregate("lines.chars", F.lit(0).cast("long"), lambda n, chars: n + chars)
    rows = (rows.withColumn("line_chars", total).drop("host", "lines").join(held, "row", "left")
            .withColumn("frequent", F.coalesce("frequent", F.array().cast("array<bigint>"))))
    left = F.col("line_chars") - F.coalesce("frequent_chars", F.lit(0))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (rows.withColumns({"left_chars": left, "base_failed": failed})
            .withColumn("kept", ~F.col("base_failed") & (F.col("left_chars") >= min_left * F.col("line_chars")))
            .drop("row", "line_chars", "frequent_chars"))


def keep_good(docs: DataFrame, text: str = "text", **limits) -> DataFrame:
    """The documents that :func:`apply_line_rules` keeps, without their frequent lines.

    Columns are those of ``docs``; a column ``n_chars`` is set to the new length.
    """
    whole = F.col("doc")[text]
    without = F.array_join(F.filter(F.split(whole, "\n"), lambda line: ~F.array_contains("frequent", line_hash(line))), "\n")
    cleaned = F.when(F.size("frequent") == 0, whole).otherwise(without)
    new = {text: cleaned, "n_chars": F.length(cleaned).cast("long")}
    return apply_line_rules(docs, text=text, **limits).where("kept").select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))
