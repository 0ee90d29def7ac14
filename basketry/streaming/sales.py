"""Nightly job: daily sales per store and department, kept current as lines and status changes arrive.

Every run takes the order lines and headers that have arrived since the last one.  It files them by
the day of their order, in folders by month, and works out anew only the days that they touch.  Lines that can't be counted
yet, or never, wait in a quarantine with their reason and are tried again by each run, so a line whose
header comes later is released then.

The folder of the job holds for each run:

* ``headers``: the newest version of each order that the run heard of.  If versions of an order differ
  in their day, its newest one is filed under each of these days, so every day knows what has left it;
* ``lines``: accepted lines that were not there before;
* ``totals``: the sales of the days that the run worked out.  The latest run counts for a day;
* ``quarantine``: the lines that waited after the run.  Only the latest run's wait now.

A run shows in the table once it is
committed; one that fails half-way changes nothing, and the next takes its place.  As lines and versions
are kept as sets, batches may come in any order, split anyhow, or twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import output_dir, stored
from ..sources import tables as T
from .store import BatchLog, history_for, read_batches

LINE_SCHEMA = "order_id BIGINT, product_id BIGINT, add_to_cart_order INT, quantity INT, reordered INT"
HEADER_SCHEMA = "order_id BIGINT, updated_at TIMESTAMP_NTZ, status STRING, store_id INT, order_day DATE"
TOTAL_SCHEMA = "store_id INT, department_id INT, orders BIGINT, units BIGINT, sales DOUBLE"
LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "quantity", "reordered"]


@dataclass
class RefreshReport:
    """What a run read, how many of its lines were known before, and how many lines now wait, by reason."""

    input_lines: int
    repeated_lines: int
    quarantined_lines: dict[str, int]
    restated_days: int


def _newest(versions: DataFrame, *keys: str) -> DataFrame:
    rest = [c for c in ("updated_at", "status", "store_id", "order_day") if c not in keys]
    return versions.groupBy(*keys).agg(F.max_by(F.struct(*rest), "updated_at").alias("_v")).select(*keys, "_v.*")


class DailySales:
    """The stored sales table under ``root`` and what is needed to keep it current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = BatchLog(spark, self.root)

    def _read(self, kind: str, schema: str, run: int | None = None, days: list | None = None) -> DataFrame:
        """Rows of all committed runs, and of the current one if it is named; with ``days``, only theirs."""
        runs = self.log.committed() + ([] if run is None else [run])
        rows = read_batches(self.spark, f"{self.root}/{kind}", runs, schema + ", day DATE, month DATE")
        if days is not None:
            rows = rows.where(F.col("month").isin(sorted({d.replace(day=1) for d in days})) & F.col("day").isin(days))
        return rows.drop("month")

    def _write(self, df: DataFrame, kind: str, run: int) -> None:
        # few files a month, while a month with very many rows is still split
        (df.withColumn("month", F.trunc("day", "month")).hint("rebalance", "month")
         .write.mode("overwrite").partitionBy("month").parquet(f"{self.root}/{kind}/batch_id={run}"))

    def quarantine(self) -> DataFrame:
        """Lines that wait, with their reason: ``missing_product``, ``unknown_product`` or ``missing_header``."""
        return read_batches(self.spark, f"{self.root}/quarantine", self.log.committed()[-1:], LINE_SCHEMA + ", reason STRING")

    def totals(self) -> DataFrame:
        """Orders, units and sales per day, store and department."""
        facts = self.log.facts()
        rows = read_batches(self.spark, f"{self.root}/totals", self.log.committed(), TOTAL_SCHEMA + ", day DATE, run INT")
        if facts is not None:
            latest = facts.select(F.explode("days").alias("day"), "batch_id").groupBy("day").agg(F.max("batch_id").alias("run"))
            rows = rows.join(latest, ["day", "run"], "left_semi")
        return rows.select("day", "store_id", "department_id", "orders", "units", "sales")

    def _file_headers(self, headers: DataFrame, run: int) -> DataFrame:
        """File the newest version of each order in the batch; returns these orders with all their days."""
        arrived = headers.select("order_id", "updated_at", "status", "store_id", F.to_date("order_ts").alias("order_day")).distinct()
        known = history_for(self._read("headers", HEADER_SCHEMA), arrived, ["order_id"])
        versions = arrived.withColumn("day", F.col("order_day")).unionByName(known)
        days = F.collect_set("day").alias("days")
        newest = F.max_by(F.struct("updated_at", "status", "store_id", "order_day"), "updated_at").alias("_v")
        orders = stored(versions.groupBy("order_id").agg(newest, days).select("order_id", "_v.*", "days"), "sales-orders")
        self._write(orders.withColumn("day", F.explode("days")).drop("days"), "headers", run)
        return orders

    def _file_lines(self, arrived: DataFrame, orders: DataFrame, products: DataFrame, run: int) -> tuple[DataFrame, int]:
        """File the new lines that can be counted and put the others aside.

        Returns the lines filed, and how many of them were only moved from another day.
        """
        waiting = self.quarantine().select(*LINE_COLUMNS)
        tried = stored(arrived.unionByName(waiting).distinct(), "sales-lines")
        homes = _newest(history_for(self._read("headers", HEADER_SCHEMA, run), tried, ["order_id"]), "order_id")
        catalog = products.select("product_id").distinct().withColumn("_known", F.lit(True))
        reason = (F.when(F.col("product_id").isNull(), "missing_product").when(F.col("_known").isNull(), "unknown_product")
                  .when(F.col("order_day").isNull(), "missing_header"))
        checked = stored(tried.join(catalog, "product_id", "left").join(homes.select("order_id", "order_day"), "order_id", "left")
                         .select(*LINE_COLUMNS, F.col("order_day").alias("day"), reason.alias("reason")), "sales-checked")
        checked.where("reason is not null").drop("day").write.mode("overwrite").parquet(f"{self.root}/quarantine/batch_id={run}")
        accepted = checked.where("reason is null").drop("reason")
        # orders that have moved to another day take their lines along
        moved = orders.where("size(days) > 1").select("order_id", F.col("order_day").alias("day"), "days")
        left = _days(moved.select(F.explode("days").alias("day")))
        along = self._read("lines", LINE_SCHEMA, days=left).drop("day").join(moved, "order_id").select(*LINE_COLUMNS, "day")
        known = self._read("lines", LINE_SCHEMA, days=_days(accepted) + left).select(*LINE_COLUMNS, "day")
        fresh = stored(accepted.unionByName(along).subtract(known), "sales-fresh")
        self._write(fresh, "lines", run)
        return fresh, along.subtract(known).count() if left else 0

    def _restate(self, days: list, products: DataFrame, aisles: DataFrame, run: int) -> None:
        """Work out the sales of whole days from the lines and orders filed under them."""
        orders = _newest(self._read("headers", HEADER_SCHEMA, run, days), "order_id", "day")
        orders = orders.where("status = 'completed' and order_day = day").select("order_id", "day", "store_id")
        lines = self._read("lines", LINE_SCHEMA, run, days)
        prices = (products.select("product_id", "unit_price", "aisle_id")
                  .join(aisles.select("aisle_id", "department_id"), "aisle_id", "left").drop("aisle_id"))
        quantity = F.coalesce("quantity", F.lit(0))
        # one row per order and department first, so that no order has to be told apart later
        per_order = (lines.join(orders, ["order_id", "day"]).join(prices, "product_id")
                     .groupBy("day", "store_id", "department_id", "order_id")
                     .agg(F.sum(quantity).alias("units"), F.sum(quantity * F.coalesce("unit_price", F.lit(0.0))).alias("sales")))
        totals = per_order.groupBy("day", "store_id", "department_id").agg(
            F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("sales").alias("sales"))
        totals.withColumn("run", F.lit(run)).write.mode("overwrite").parquet(f"{self.root}/totals/batch_id={run}")

    def refresh(self, lines: DataFrame, headers: DataFrame, products: DataFrame, aisles: DataFrame) -> RefreshReport:
        """Take in a batch of lines and headers, either of which may be empty."""
        run = max(self.log.committed(), default=-1) + 1
        arrived = stored(lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")), "sales-arrived")
        n_input = arrived.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
        n_waiting = self.quarantine().count()
        orders = self._file_headers(headers, run)
        fresh, n_moved = self._file_lines(arrived.drop("copies"), orders, products, run)
        days = sorted(set(_days(orders.select(F.explode("days").alias("day"))) + _days(fresh)))
        self._restate(days, products, aisles, run)
        self.log.commit(run, "committed BOOLEAN, days ARRAY<DATE>", days=days)
        reasons = {r["reason"]: r["count"] for r in self.quarantine().groupBy("reason").count().collect()}
        # what is new is either filed or waits now and did not before
        n_new = fresh.count() - n_moved + sum(reasons.values()) - n_waiting
        return RefreshReport(n_input, n_input - n_new, reasons, len(days))


def _days(df: DataFrame) -> list:
    """The days in a table; there are no more than the calendar has."""
    return [r["day"] for r in df.select("day").distinct().collect() if r["day"]]


def daily_sales_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Daily sales after a first run over the whole order feed."""
    sales = DailySales(spark, output_dir(spark, "daily-sales"))
    sales.refresh(T.order_lines(spark, base), T.order_headers(spark, base), T.products(spark, base), T.aisles(spark, base))
    return sales.totals()


# DuckDB SQL stating the same result.
DAILY_SALES_REFRESH_SQL = """
WITH newest AS (SELECT order_id, arg_max(status, updated_at) AS status, arg_max(store_id, updated_at) AS store_id,
                       CAST(arg_max(order_ts, updated_at) AS DATE) AS day FROM order_headers GROUP BY 1),
lines AS (SELECT DISTINCT * EXCLUDE (ingested_at) FROM order_lines)
SELECT day, store_id, department_id, count(DISTINCT order_id) AS orders, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS units,
       sum(coalesce(quantity, 0) * coalesce(unit_price, 0)) AS sales
FROM lines JOIN newest USING (order_id) JOIN products USING (product_id) LEFT JOIN aisles USING (aisle_id)
WHERE status = 'completed' GROUP BY 1, 2, 3
"""
