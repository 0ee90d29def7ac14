"""Session helpers: the shared checkpoint folder and small-table materialisation."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), if one is set."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a derived table so that later jobs read it instead of recomputing it.

    The table is written to the session's checkpoint folder, which survives the loss of an
    executor.  Without a checkpoint folder the table is left lazy: later jobs recompute it
    from its lineage, which is slower but equally correct.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df


def bounded_broadcast(df: DataFrame, max_rows: int) -> tuple[DataFrame, int]:
    """Return ``(table, rows)`` with the table marked for broadcast only if it holds at most
    ``max_rows`` rows.

    The row count is measured, not assumed.  Above the bound the table is returned unmarked,
    so joins against it fall back to a shuffle join (which adaptive execution splits when
    keys are skewed).
    """
    small = materialize(df)
    rows = small.count()
    return (F.broadcast(small) if rows <= max_rows else small), rows


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a derived table once and read it back, so that all later reads see the same rows."""
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written output.

    It lies in the session's shared checkpoint folder when one is set.  A local session
    without one gets a new local temporary folder; a cluster session without one is refused,
    as its executors could not share a machine-local folder.  Each call gets its own folder,
    which is kept, because DataFrames read back from it are lazy.
    """
    base = checkpoint_dir(spark)
    if base:
        return f"{base.rstrip('/')}/basketry-output/{name}-{uuid.uuid4().hex}"
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for jobs that write output")
    return tempfile.mkdtemp(prefix=f"basketry-{name}-")
