"""Turning columns into rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells that one expression turns into rows.
SHARE = 10


def stacked(df: DataFrame, cells: Sequence[Column], ids: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``df`` and cell, with ``ids`` and the fields of the cell, a struct.

    Cells are stacked ``SHARE`` at a time.  Each share reads only its own columns, so no column is scanned twice,
    and stays small enough for the JVM to compile; one long list of cells would run interpreted.
    """
    shares = [df.select(*ids, F.inline(F.array(*cells[start:start + SHARE]))) for start in range(0, len(cells), SHARE)]
    return reduce(DataFrame.union, shares)
