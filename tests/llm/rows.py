"""Small document tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, words string"


def prose(n: int, seed: int, vocabulary: int = 400) -> str:
    """``n`` made-up words in lines of two sentences."""
    r = random.Random(seed)
    words = ["".join(r.choice("aeioubdgklmnrst") for _ in range(r.randint(1, 8))) for _ in range(n)] if not vocabulary else \
        ["w" + "".join("abcdefghij"[int(c)] for c in str(r.randrange(vocabulary))) + "x" for _ in range(n)]
    return "".join(w + (".\n" if k % 24 == 23 else ". " if k % 12 == 11 else " ") for k, w in enumerate(words)).strip()


ODD_TEXTS = [None, "", " \t\n ", "one", "two words", "x", "é à ß ẞ İ ſ K", "tab\tand\x0bfeed\x0c\r\n end", "a a a a a a", "  wide　spaces", "emoji 👩‍👩‍👧 ok", "line\n\nline\n line\nline",
             "long " * 30_000, "é ́ combining", "\x00 nul", "<|endoftext|> special"]


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None, sources: list[str | None] | None = None) -> DataFrame:
    """A table like the corpus's, with extra columns whose names operators use themselves."""
    rows = [(ids[k] if ids else k, t, "en", sources[k] if sources else "host", len(t or ""), 1.5, "extra") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)
