"""CSV sinks for result tables.

``write_single_csv`` writes exactly one part file with a header, in a given order, replacing
the target folder: many tasks sort the rows, and one writer reads their compact files one after
another, so it neither sorts nor holds the rows.  ``write_ordered_csv_parts`` is the form for results too large for one
writer: rows are range-partitioned on the sort keys, every part is sorted, and reading the
parts in file-name order gives the global order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..session import output_dir


def write_single_csv(df: DataFrame, path: str, order: Sequence[Column | str] = ()) -> None:
    """Write ``df`` as one CSV file with a header line into ``path``, replacing the folder.

    Sorted rows are stored in columns first, where equal neighbours take next to no space.  The
    files are read in the order of their names, which is the order of the sort.  An empty result
    still writes the header line.
    """
    if not order:
        df.repartition(1).write.option("header", True).mode("overwrite").csv(path)
        return
    spark, stored = df.sparkSession, output_dir(df.sparkSession, "sorted-rows")
    df.orderBy(*order).write.option("compression", "zstd").parquet(stored)
    names = sorted(file.rsplit("/", 1)[-1] for file in spark.read.schema(df.schema).parquet(stored).inputFiles())
    parts = [spark.read.schema(df.schema).parquet(f"{stored}/{name}") for name in names]
    one = reduce(DataFrame.union, parts).coalesce(1)
    one.write.option("header", True).mode("overwrite").csv(path)


def write_ordered_csv_parts(df: DataFrame, path: str, order: Sequence[Column | str],
                            parts: int | None = None) -> None:
    """Write ``df`` as ordered CSV part files, each with a header, replacing the folder."""
    spark = df.sparkSession
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, *order)
       .sortWithinPartitions(*order)
       .write.option("header", True).mode("overwrite").csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with a header line and an explicit schema."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
