"""Derived tables written once to shared storage, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import output_dir
from ..sources.tables import read_table

# Most ids that are sent to every executor to pick rows by; they take about 100 MB there.
SENT_IDS = 2_000_000


def documents(spark, base: str, *columns: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return read_table(spark, base, "documents", *columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the session's shared checkpoint folder and read it back.

    Later jobs start from the files, whatever executors have gone in between.
    """
    path = output_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_ids(ids: DataFrame, name: str, most: int = SENT_IDS) -> DataFrame:
    """The distinct rows of ``ids``, stored, and marked for broadcast if there are at most ``most``.

    A semi or anti join with them then leaves long texts where they are.
    """
    ids = stored(ids.distinct(), name)
    return F.broadcast(ids) if ids.count() <= most else ids


def stored_buckets(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Like ``stored``, in buckets by ``key``, so that grouping by it later needs no shuffle.

    Buckets need an entry in the session's catalog: an external table with a fresh name.
    """
    path = output_dir(df.sparkSession, name)
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    df.write.option("compression", "zstd").option("path", path).bucketBy(buckets, key).saveAsTable(table)
    return df.sparkSession.table(table)
