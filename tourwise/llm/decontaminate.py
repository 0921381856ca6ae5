"""Benchmark decontamination with SimHash fingerprints of item-sized windows.

A document is compared with a benchmark item through windows as long as the item. Each window gets a
SimHash of its five-word shingles. Multi-index blocks find every item whose fingerprint lies within the
radius: of ``radius + 1`` blocks at least one is equal, and windows only meet items of their own length.
The candidates are verified by exact weighted-shingle similarity. Everything is DataFrame functions.

A window without any shingle of the benchmark has similarity zero, so only windows that line up with a
shared shingle get a fingerprint: that leaves the result whole and spares the windows in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourwise.llm.common import free_name, small, upper_case
from tourwise.sources.sinks import written

BITS = 64


def _shingled(frame: DataFrame, text: str, shingle_words: int) -> DataFrame:
    """Add ``words``, the upper-cased runs of letters and digits of ``text``, and ``shingles``, their hashes.

    Fewer words than a shingle has are one shingle; no words have none.
    """
    plain = F.regexp_replace(upper_case(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    frame = frame.withColumn("words", F.array_remove(F.split(plain, " "), ""))
    shingle = lambda word, i: F.xxhash64(word, *(F.get("words", i + k) for k in range(1, shingle_words)))
    count = F.when(F.size("words") == 0, 0).otherwise(F.greatest(F.size("words") - (shingle_words - 1), F.lit(1)))
    return frame.withColumn("shingles", F.slice(F.transform("words", shingle), F.lit(1), count))


def _numbered(hashes: Column, name: str) -> Column:
    """Tell repeats in the sorted array column ``name`` apart, so that set sizes weigh a shingle by its count."""
    again = lambda x, i: F.when(F.get(name, i - 1) == x, F.xxhash64(x, i - F.array_position(name, x))).otherwise(x)
    return F.transform(hashes, again)


def _fingerprint(name: str) -> Column:
    """SimHash of the array column ``name``: bit k is 1 if set in over half the hashes."""
    ones = lambda k: F.aggregate(name, F.lit(0), lambda n, x: n + F.getbit(x, k).cast("int"))
    bit = lambda k: F.when(2 * ones(k) > F.size(name), F.call_function("shiftleft", F.lit(1).cast("long"), k)).otherwise(F.lit(0).cast("long"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"), lambda bits, k: bits.bitwiseOR(bit(k)))


def _blocks(fingerprint: str, radius: int) -> Column:
    """The ``radius + 1`` blocks of a fingerprint, as structs of number and value."""
    edges = [BITS * k // (radius + 1) for k in range(radius + 2)]
    cut = lambda low, high: F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
    return F.array(*(F.struct(F.lit(k).alias("block"), cut(low, high).alias("value")) for k, (low, high) in enumerate(zip(edges, edges[1:]))))


def _first_equal(a: str, b: str, radius: int) -> Column:
    """Number of the first block on which two fingerprints agree."""
    pairs = F.zip_with(_blocks(a, radius), _blocks(b, radius), lambda x, y: x["value"] == y["value"])
    return F.array_position(pairs, True) - 1


def _marked(frame: DataFrame, name: str) -> DataFrame:
    """Add ``bits``, the fingerprint of the sorted hashes in column ``name``, and tell their repeats apart."""
    return frame.withColumn("bits", _fingerprint(name)).withColumn(name, _numbered(F.col(name), name))


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", shingle_words: int = 5,
               min_similarity: float = 0.8, radius: int = 18) -> DataFrame:
    """Windows of ``docs`` that repeat an item of ``items``.

    Returns one row per document row and item: ``doc``, a struct of the document's columns; ``item_id``;
    ``start_word`` and ``n_words`` of the most similar window (the first of equals); ``similarity``, the
    weight of common over all shingles of window and item, each weighing as often as it occurs. Case,
    punctuation and white space don't count. Null and empty texts and items match nothing, and neither do items without an
    id. Repeated rows of ``docs`` each have their own rows.

    ``radius`` is the largest difference of two fingerprints in bits; 18 is three standard deviations
    above the mean difference at similarity 0.8.
    """
    items = _shingled(items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")), "text", shingle_words)
    items = written(items.where(F.size("words") > 0).select("item_id", F.size("words").alias("n_words"), "shingles"), "items")
    seeds = (items.select("n_words", F.posexplode("shingles").alias("offset", "shingle")).distinct())

    texts = docs.select(F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    # Outer forms here and below add no filter on an array's size, which would compute the array anew for each element.
    places = _shingled(texts, "text", shingle_words).select("key", F.posexplode_outer("shingles").alias("at", "shingle"))
    windows = (places.join(small(written(seeds, "seeds")), "shingle").select("key", (F.col("at") - F.col("offset")).alias("start"), "n_words")
               .groupBy("key").agg(F.collect_set(F.struct("start", "n_words")).alias("windows")))

    rows = docs.select(F.struct(F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")).alias("doc"), F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    rows = _shingled(rows.join(small(written(windows, "windows")), "key"), "text", shingle_words)
    # A window that hangs over an end of the text has what lies inside it.
    inside = lambda w: F.slice("shingles", F.greatest(w["start"], F.lit(0)) + 1,
                               F.greatest(F.lit(1), w["n_words"] - (shingle_words - 1)) + F.least(w["start"], F.lit(0)))
    cut = F.transform("windows", lambda w: F.struct(w["start"].alias("start"), w["n_words"].alias("n_words"), F.sort_array(inside(w)).alias("of_window")))
    rows = _marked(rows.select("doc", F.inline_outer(cut)), "of_window").withColumn("blocks", _blocks("bits", radius))

    items = _marked(items.withColumn("of_item", F.sort_array("shingles")), "of_item").withColumnRenamed("bits", "item_bits")
    index = items.select("item_id", "n_words", "item_bits", F.inline(_blocks("item_bits", radius)))
    near = (rows.select("doc", "start", "n_words", "of_window", "bits", F.inline_outer("blocks"))
            .join(small(written(index, "index")), ["n_words", "block", "value"])
            .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= radius)
            # A pair may agree on several blocks; it counts at the first.
            .where(F.col("block") == _first_equal("bits", "item_bits", radius)))
    found = near.join(small(items.select("item_id", "of_item")), "item_id")
    similarity = F.size(F.array_intersect("of_window", "of_item")) / F.size(F.array_union("of_window", "of_item"))
    found = found.withColumn("similarity", similarity).where(F.col("similarity") >= min_similarity)
    best = F.max_by(F.struct(F.greatest("start", F.lit(0)).alias("start_word"), "n_words", "similarity"), F.struct("similarity", -F.col("start")))
    return (found.groupBy(F.col("doc.row").alias("row"), "item_id").agg(best.alias("best"), F.first("doc.doc").alias("doc"))
            .select("doc", "item_id", "best.*"))


def drop_leaked(docs: DataFrame, items: DataFrame, text: str = "text", **settings) -> DataFrame:
    """The documents of ``docs`` without any window that repeats an item; all their columns, whatever their names.

    Null and empty texts repeat nothing and stay. Rows with equal texts stay or go together. Items count whether or not they have an id.
    """
    name = free_name("leaked", docs)
    items = items.select(F.monotonically_increasing_id().alias("item_id"), F.col(text))
    digest = lambda column: F.md5(F.coalesce(column, F.lit("")))
    leaked = find_leaks(docs.select(text), items, text, **settings).select(digest(F.col("doc")[text]).alias(name)).distinct()
    return docs.join(small(written(leaked, "leaked")), digest(F.col(text)) == F.col(name), "left_anti")
