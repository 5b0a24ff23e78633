"""Session-level settings the operators read: bucket counts and the shared output folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and written tables, shared by every executor.

    The cluster names it in ``spark.checkpoint.dir``; the SparkContext turns that
    into its checkpoint directory.  When a session has none (a bare local
    session), one is set under the session's warehouse location; on a cluster that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_prepframe_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


#: Folder of each table that this process has written and not deleted, for as long as the DataFrame that reads it exists.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
#: Folders written inside each open ``scratch_tables`` block, the innermost last.
_blocks: list[list[str]] = []


def write_table(df: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder, in folders ``by`` its values, and return the written table.

    The returned DataFrame reads the files back, so its lineage is cut and a
    lost executor never forces the producing job to rerun.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    df.write.mode("error").partitionBy(*by).parquet(path)
    table = spark.read.parquet(path)
    _folders[table] = path
    if _blocks:
        _blocks[-1].append(path)
    return table


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables that ``write_table`` writes inside the block when it ends.

    Read or write all results inside the block: operators are lazy, and what they return may read such tables.  The
    block gets a function that spares a table: ``table = keep(write_table(...))``.  It then belongs to the enclosing
    block, if there is one.
    """
    written: list[str] = []

    def keep(table: DataFrame) -> DataFrame:
        written.remove(_folders[table])
        if len(_blocks) > 1:
            _blocks[-2].append(_folders[table])
        return table

    _blocks.append(written)
    try:
        yield keep
    finally:
        _blocks.remove(written)
        for path in written:
            _delete(spark, path)


def delete_table(table: DataFrame) -> None:
    """Delete a table that ``write_table`` returned in this process; nothing may read it any more."""
    path = _folders.pop(table)
    for written in _blocks:
        if path in written:
            written.remove(path)
    _delete(table.sparkSession, path)


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def rank_buckets(spark: SparkSession, rows: int) -> int:
    """Number of value buckets for distributed prefix sums over ``rows`` values.

    Each bucket becomes one rank window partition, so it is sized to hold
    about ``prepframe.rowsPerBucket`` rows (default two million).  Small
    inputs use one bucket and skip the cut-point pass entirely.  The count
    is capped so the cut points shipped to every task stay small.
    """
    per_bucket = int(spark.conf.get("prepframe.rowsPerBucket", "2000000"))
    cap = int(spark.conf.get("prepframe.maxRankBuckets", "20000"))
    return max(1, min(cap, -(-rows // max(1, per_bucket))))
