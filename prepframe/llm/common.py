"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: Tables of at most this many rows are broadcast; larger ones are joined by shuffling.
BROADCAST_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def uniform(*columns: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on the seed and the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def small_side(table: DataFrame, rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcasting if its counted ``rows`` are few, else as it is."""
    return F.broadcast(table) if rows <= limit else table


def shuffle_partitions(table: DataFrame) -> int:
    return int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))


#: Where a text can be cut without cutting a word: before a blank or line break that follows a word.
_GAP = re.compile(r"(?<=[^\s\x1c-\x1f])(?=[ \t-\r])")


def text_slices(text: str, length: int = 1 << 20) -> Iterator[str]:
    """A text in parts of about ``length`` characters that begin at the white space between two words."""
    start = 0
    while len(text) - start > length and (gap := _GAP.search(text, start + length)):
        yield text[start:gap.start()]
        start = gap.start()
    yield text[start:]
