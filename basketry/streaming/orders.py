"""A current-orders table kept from the order change log by idempotent upserts.

The table is split into hash buckets of ``order_id``.  Upserting a batch rewrites only the
buckets the batch touches: the stored rows of those buckets and the batch's versions are
combined, and per order the version with the greatest ``updated_at`` wins (an earlier or
equal version never replaces the stored one).  Each rewrite goes to a new folder per batch
and bucket, and the commit log records which buckets a batch rewrote, so readers take every
bucket from its latest committed rewrite.  Applying batches in any order or applying one
again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import output_dir
from ..sources import tables as T
from .store import BatchLog

ORDER_COLUMNS = ("order_id", "shopper_id", "order_number", "order_ts", "days_since_prior",
                 "store_id", "channel", "status", "updated_at")
DEFAULT_BUCKETS = 16


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per order, the row with the greatest ``updated_at`` (ties are identical copies)."""
    rest = [c for c in ORDER_COLUMNS if c != "order_id"]
    best = versions.groupBy("order_id").agg(
        F.max_by(F.struct(*rest), F.struct("updated_at", *rest)).alias("_v"))
    return best.select("order_id", *[F.col(f"_v.{c}").alias(c) for c in rest])


class CurrentOrders:
    """The latest version of every order, stored in hash buckets with per-batch rewrites."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.log = BatchLog(spark, self.root)
        self.schema = None

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("order_id"), F.lit(self.buckets)).cast("int")

    def _latest_paths(self, only: set[int] | None = None) -> list[str]:
        facts = self.log.facts()
        if facts is None:
            return []
        latest: dict[int, int] = {}  # batches may be committed in any order of their ids
        for r in facts.select("turn", "batch_id", "buckets").orderBy("turn").collect():
            latest |= dict.fromkeys(r["buckets"], r["batch_id"])
        return [f"{self.root}/data/batch_id={bid}/bucket={b}" for b, bid in sorted(latest.items())
                if only is None or b in only]

    def read(self, only: set[int] | None = None) -> DataFrame | None:
        paths = self._latest_paths(only)
        if not paths:
            return None
        return self.spark.read.parquet(*paths).select(*ORDER_COLUMNS)

    def upsert(self, batch: DataFrame, batch_id: int) -> bool:
        """Upsert one batch of order versions; False when the batch was already committed."""
        if self.log.is_committed(batch_id):
            return False
        incoming = latest_versions(batch.select(*ORDER_COLUMNS)).withColumn("bucket", self._bucket())
        touched = sorted(r["bucket"] for r in incoming.select("bucket").distinct().collect())
        stored = self.read(set(touched))
        merged = incoming.drop("bucket")
        if stored is not None:
            merged = latest_versions(stored.unionByName(merged))
        (merged.withColumn("bucket", self._bucket())
         .write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{self.root}/data/batch_id={batch_id}"))
        self.log.commit(batch_id, "committed BOOLEAN, buckets ARRAY<INT>, turn BIGINT",
                        buckets=touched, turn=len(self.log.committed()))
        return True


def order_headers_current_upsert(spark: SparkSession, base: str, batches: int = 4) -> DataFrame:
    """The current-orders table after upserting the change log in ``batches`` hash splits,
    newest split first, and the first split once more."""
    log = T.order_headers(spark, base, *ORDER_COLUMNS)
    table = CurrentOrders(spark, output_dir(spark, "current-orders"))
    split = F.pmod(F.xxhash64("updated_at", "order_id"), F.lit(batches))
    order = list(range(batches - 1, -1, -1)) + [batches - 1]
    for i, part in enumerate(order):
        table.upsert(log.where(split == part), i)
    return table.read()


# DuckDB SQL stating the same result, used by the tests as an independent check.
ORDER_HEADERS_CURRENT_UPSERT_SQL = """
SELECT DISTINCT ON (order_id) * FROM order_headers ORDER BY order_id, updated_at DESC
"""
