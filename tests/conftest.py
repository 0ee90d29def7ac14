"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("aisles", "products", "shoppers", "order_headers", "order_lines",
          "purchase_lines", "cart_events")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="basketry-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("basketry-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _rounded(con, relation: str) -> str:
    cols = con.execute(f"DESCRIBE SELECT * FROM {relation}").fetchall()
    parts = []
    for name, ctype, *_ in cols:
        q = f'"{name}"'
        parts.append(f"round({q}, 9) AS {q}" if ctype in ("DOUBLE", "FLOAT") else q)
    return f"SELECT {', '.join(parts)} FROM {relation}"


def assert_same_rows(spark_df, sql: str, base: str, ordered: bool = False) -> None:
    """The DataFrame holds the same rows as the DuckDB statement (as a bag, or in order).

    The Spark result is written to Parquet and compared inside DuckDB, doubles to 9 places.
    """
    if ordered:
        got = rows_of(spark_df)
        want = [tuple(_norm(v) for v in r) for r in duck(base).execute(sql).fetchall()]
        assert len(got) == len(want), (len(got), len(want))
        assert got == want
        return
    out = os.path.join(tempfile.mkdtemp(prefix="basketry-result-"), "result")
    spark_df.write.parquet(out)
    con = duck(base)
    con.execute(f"CREATE VIEW got AS {_rounded(con, f'read_parquet(\'{out}/*.parquet\')')}")
    con.execute(f"CREATE TABLE want_raw AS {sql}")
    con.execute(f"CREATE VIEW want AS {_rounded(con, 'want_raw')}")
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    assert n_got == n_want, (n_got, n_want)
    extra = con.execute("SELECT * FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want) LIMIT 5").fetchall()
    missing = con.execute("SELECT * FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got) LIMIT 5").fetchall()
    assert not extra and not missing, (extra, missing)
