"""Secret scan that reads assignments.

Three plain patterns find what looks like a secret anywhere. Besides, texts are lexed as source code or
configuration: every assignment becomes a pair of name and literal, names that are assigned another name
get its literal (constants are propagated), and a literal is scored by how sensitive its target names
are and by how random it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourwise.llm.common import slices

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "named")
#: One of these is in every text that holds an ``assign`` match.
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX_DIGITS, HEX_RUN, LEAST_HEX = frozenset("0123456789abcdef"), re.compile("[0-9a-f]*"), 32

#: An assignment sign with its value: a literal in one of five kinds of quotes, a number or another name. It starts with one
#: of two characters, for which texts are searched much faster than for names.
VALUE = re.compile(r"""(?xs) (?: := | => | =(?!=) | :(?![:/]) ) [ \t]*+ (?:
    \"{3} ((?: [^"\\] | \\. | "(?!"") )*+) \"{3} | \'{3} ((?: [^'\\] | \\. | '(?!'') )*+) \'{3} | ` ((?: [^`\\] | \\. )*+) ` |
    " ((?: [^"\\\n] | \\. )*+) " | ' ((?: [^'\\\n] | \\. )*+) ' | ([^\s"'`,;(){}\[\]<>]++) )""")
UNQUOTED = 6
#: What may follow the first word of a type between it and the sign: ``name: list[str] | None = ...``.
REST_OF_TYPE = re.compile(r"(?:\[[^\n=]*\]|<[^\n=]*>)?[ \t]*+(?:\|[ \t]*+[\w.\[\]]++[ \t]*+)*+")
NAME_START = re.compile("[A-Za-z_$]")
NAME = re.compile(r"[A-Za-z_$][\w.$-]*")
#: How far a part of a target name points to a secret, from 0 to 1.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "pass": 0.7, "secret": 1.0, "token": 0.8, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "private": 0.5, "auth": 0.5, "access": 0.3, "key": 0.5, "bearer": 0.8, "signature": 0.5,
}
#: Values that stand for a secret without being one.
PLACEHOLDERS = re.compile(r"(?i)(x+|\*+|\.+|none|null|nil|true|false|undefined|todo|changeme|example|placeholder|your[-_ ].*|<.*|\[.*\]|\$\{?.*|%\(?.*)")
MIN_SCORE = 1.0


def name_score(name: str) -> float:
    """Sum of what the parts of a name say: ``dbPassword``, ``DB_PASSWORD`` and ``db-password`` are alike."""
    parts = re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)
    return sum(SENSITIVE.get(part.lower(), 0.0) for part in set(parts))


def means_phrase(name: str) -> bool:
    """Whether a name is that of a passphrase, which may hold spaces."""
    return "passphrase" in re.sub("[^a-z]", "", name.lower())


def literal_score(value: str, phrase: bool = False) -> float:
    """0 for placeholders, short values and, but for a ``phrase``, those with spaces; else bits of entropy a character as a share of 4, at most 1."""
    if len(value) < 8 or PLACEHOLDERS.fullmatch(value) or " " in value.strip() and not phrase:
        return 0.0
    counts = Counter(value).values()
    return min(1.0, -sum(n / len(value) * math.log2(n / len(value)) for n in counts) / 4)


def hex_runs(text: str) -> Iterator[tuple[int, int]]:
    """Spans of at least 32 hexadecimal digits: each covers a position in 32, so only those are looked at."""
    end = 0
    for at in range(LEAST_HEX - 1, len(text), LEAST_HEX):
        if at >= end and text[at] in HEX_DIGITS:
            start, end = at, HEX_RUN.match(text, at).end()
            while start and text[start - 1] in HEX_DIGITS:
                start -= 1
            if end - start >= LEAST_HEX:
                yield start, end


def target_of(text: str, end: int) -> str | None:
    """The name that ends before the sign at ``end``. Signs have separate names and blanks before them, so a text takes linear time."""
    while end and text[end - 1] in " \t":
        end -= 1
    for _ in range(2):
        if end and text[end - 1] in "\"'`]?":
            end -= 1
    start = end
    while start and (text[start - 1].isalnum() or text[start - 1] in "_.$-"):
        start -= 1
    first = NAME_START.search(text, start, end)
    return first and text[first.start():end]


def assignments(text: str) -> Iterator[tuple[str, int, int, str, bool]]:
    """Every assignment as name, start and end of its value, the value, and whether it is quoted.

    Of ``name: type = value`` the type is neither a value nor, unless it sounds like a secret itself, a name.
    """
    typed = None
    for m in VALUE.finditer(text):
        name = target_of(text, m.start())
        value = (*m.span(m.lastindex), m[m.lastindex], m.lastindex < UNQUOTED)
        if typed and m[0][0] == "=" and REST_OF_TYPE.fullmatch(text, typed[2], m.start()):
            yield typed[0], *value
            if name_score(typed[3]) and name:
                yield name, *value
            typed = None
            continue
        if typed:
            yield typed
        typed = (name, *value) if name and m.lastindex == UNQUOTED and m[0][0] == ":" and m[0][1] != "=" else None
        if name and not typed:
            yield name, *value
    if typed:
        yield typed


def named_secrets(text: str) -> set[tuple[int, int]]:
    """Spans of literals whose own or propagated target names, and whose looks, make them secrets.

    An unquoted value that is itself an assigned name passes that name's literal on to the target. The
    literal nearest before the use counts, or else the first after it. A value that is never assigned is a literal itself.
    """
    if "=" not in text and ":" not in text:
        return set()
    literals: dict[str, tuple[int, int, str]] = {}
    targets: dict[tuple[int, int, str], set[str]] = {}
    waiting: dict[str, list[tuple[str, int, int]]] = {}
    assigned = set()
    for name, start, end, value, quoted in assignments(text):
        assigned.add(name)
        if not quoted and NAME.fullmatch(value) and value in literals:
            literals[name] = literals[value]
        elif not quoted and value.isidentifier() and not any(c.isdigit() for c in value):
            waiting.setdefault(value, []).append((name, start, end))
            continue
        else:
            literals[name] = (start, end, value)
        # Names that were given this one before it had a literal get it now, and so do those given theirs.
        given = [name]
        while given:
            target = given.pop()
            literals.setdefault(target, literals[name])
            targets.setdefault(literals[name], set()).add(target)
            given += [name for name, *_ in waiting.pop(target, [])]
    for value in [value for value in waiting if value not in assigned]:
        for name, start, end in waiting.pop(value):
            given = [name]
            while given:
                target = given.pop()
                targets.setdefault((start, end, value), set()).add(target)
                given += [name for name, *_ in waiting.pop(target, [])]
    return {(start, end) for (start, end, value), names in targets.items()
            if (likely := literal_score(value, any(map(means_phrase, names)))) and max(map(name_score, names)) + likely / 2 >= MIN_SCORE}


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Spans of secrets as kind, start and end (exclusive, in code points), by start and then by kind.

    ``assign`` (value of 8 characters or more), ``access`` (16 or more) and ``hex`` (32 or more) are the plain patterns'
    matches, leftmost and without overlap within a kind; ``named`` are the literals of assignments.
    """
    text = text or ""
    found = [("hex", *span) for span in hex_runs(text)]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    low = text.lower()
    if any(name in low for name in ASSIGN_NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("named", *span) for span in named_secrets(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def redact(text: str | None, mask: str = "[secret]") -> str | None:
    """The text with every secret replaced by ``mask``; of an ``assign`` match only the value."""
    out, done = [], 0
    for kind, start, end in secrets(text):
        if kind == "assign":
            start = ASSIGN.match(text, start).start(2)
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``spans`` (kind, start, end) of every row of ``docs``; null and empty texts have none."""
    schema = docs.select(F.col(id).alias("id")).withColumn("spans", F.lit(None).cast(SPANS)).schema
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in secrets(t)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["id", "spans"])
    return docs.select(F.col(id), F.col(text)).mapInArrow(of, schema).withColumnRenamed("id", id)


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with the secrets in ``text`` masked; ``n_chars`` follows, if there."""
    at = docs.columns.index(text)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            clean = pa.array([redact(t) for t in batch.column(at).to_pylist()], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([clean if k == at else c for k, c in enumerate(batch.columns)], schema=batch.schema)
    clean = docs.mapInArrow(of, docs.schema)
    return clean.withColumn("n_chars", F.length(text).cast("long")) if "n_chars" in docs.columns else clean
