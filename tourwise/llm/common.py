"""Helpers shared by the corpus operators: words, size checks, text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words, besides the plain space.
OTHER_SPACES = "\t\n\x0b\x0c\r"
#: Documents turned into Python strings at a time, so that long texts don't pile up.
ROWS_AT_A_TIME = 256
#: Words whose results a worker remembers before it starts anew.
REMEMBERED = 500_000


def words_of(text: Column) -> Column:
    """Array of the words of ``text``: runs of anything but ASCII white space. Null has none."""
    # One replacement after the other is many times faster than ``translate``.
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), OTHER_SPACES, F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(spaced, " "), "")


def upper_case(text: Column) -> Column:
    """``text`` in upper case; null stays null.

    By a format, because ``upper`` and ``lower`` first build case tables for all of Unicode, which takes each
    executor half a minute.
    """
    return F.when(text.isNotNull(), F.format_string("%S", text))


def free_name(name: str, frame: DataFrame) -> str:
    """``name``, with underscores after it if ``frame`` has such a column."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def small(frame: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark a written table for broadcast if it has at most ``max_rows`` narrow rows.

    Beyond that it is left as it is, and Spark joins it by a shuffle.
    """
    return F.broadcast(frame) if frame.count() <= max_rows else frame


class Remembered(dict):
    """What ``of`` gives for each word, worked out when a word is first looked up."""

    def __init__(self, of: Callable[[str | bytes], int | bytes]):
        super().__init__()
        self.of = of

    def __missing__(self, word: str | bytes) -> int | bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = self.of(word)
        return found


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
            yield batch.slice(start, ROWS_AT_A_TIME)
