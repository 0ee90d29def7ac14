"""The CSV job, its line parser, sink, output-path rule and the exactly-once ingest,
on small files written by the tests."""

from __future__ import annotations

import glob
import gzip
import os
import shutil
import subprocess
import sys
import tempfile

import pyspark
import pytest

from basketry.plans import csv_job as J
from basketry.sources import csv_sink
from basketry.sources.csv_sink import write_single_csv


def write_files(files: dict[str, bytes]) -> str:
    root = os.path.join(tempfile.mkdtemp(prefix="csvjob-"), "in", "purchases")
    for name, data in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    return root


LINES = [
    ("1,12", "data", 1, 12), ("1,12,x,y", "data", 1, 12), ("1,12,", "data", 1, 12),
    ("+1,-012", "data", 1, -12), ("1, 12", "malformed", None, None),
    ('"1","12"', "malformed", None, None), ("1,12.0", "malformed", None, None),
    ("1,", "malformed", None, None), (",12", "malformed", None, None),
    ("1", "malformed", None, None), ("", "malformed", None, None),
    ("1,2147483648", "malformed", None, None), ("-2147483648,2147483647", "data", -2147483648, 2147483647),
    ("1,١٢", "malformed", None, None), ("1;12", "malformed", None, None),
    ("1,\t12", "malformed", None, None), ("00000000000000000012,7", "data", 12, 7),
]


def test_line_classes(spark):
    # line 2 onwards, so that no line can be a header
    body = "order_id,product_id\n" + "".join(v + "\n" for v, *_ in LINES)
    root = write_files({"a.csv": body.encode("utf-8")})
    got = {r["line_no"]: r for r in J.read_purchase_lines(spark, root).collect()}
    assert got[1]["kind"] == "header"
    for i, (value, kind, order_id, product_id) in enumerate(LINES, start=2):
        assert (got[i]["kind"], got[i]["order_id"], got[i]["product_id"]) == (kind, order_id, product_id), value


def read_text_parts(path: str) -> list[str]:
    parts = sorted(glob.glob(os.path.join(path, "part-*.csv")))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as f:
        return f.read().splitlines()


def test_job_writes_one_ranked_file_and_reruns(spark):
    root = write_files({"a.csv": b"order_id,product_id\n1,1\n1,2\n1,3\n2,2\n",
                        "b.csv": b"2,3\n3,9\n3,9\n"})
    report = J.run_csv_job(spark, root)
    out = os.path.join(os.path.dirname(os.path.dirname(root)), "out") + "/"
    assert report.output_path == out and report.record_count == 7
    assert read_text_parts(out) == ["product1,product2,count", "2,3,2", "1,2,1", "1,3,1"]
    back = J.read_job_output(spark, out)
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["int", "int", "int"]
    # a rerun on other input replaces everything
    with open(os.path.join(root, "b.csv"), "wb") as f:
        f.write(b"7,8\n")
    J.run_csv_job(spark, root)
    assert read_text_parts(out) == ["product1,product2,count", "1,2,1", "1,3,1", "2,3,1"]


def test_job_fails_without_writing(spark):
    root = write_files({"a.csv": b"1,2\n1,3\n"})
    J.run_csv_job(spark, root)
    out = J.derive_output_path(root)
    before = read_text_parts(out)
    with open(os.path.join(root, "a.csv"), "ab") as f:
        f.write(b"1, 4\n")
    with pytest.raises(J.MalformedInputError):
        J.run_csv_job(spark, root)
    assert read_text_parts(out) == before


def test_empty_result_still_has_header(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="sink-"), "out")
    write_single_csv(spark.createDataFrame([], "product1 INT, product2 INT, count INT"), out)
    assert read_text_parts(out) == ["product1,product2,count"]
    write_single_csv(spark.createDataFrame([], "product1 INT, product2 INT, count INT"), out, ["count"])
    assert read_text_parts(out) == ["product1,product2,count"]


def test_many_tasks_sort_and_one_writes(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="sink-")
    monkeypatch.setattr(csv_sink, "output_dir", lambda *_: f"{root}/sorted rows")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(5000).selectExpr("id * 37 % 5000 AS a", "id % 7 AS b", "if(id % 3 = 0, null, 'x, y') AS c")
        write_single_csv(df, f"{root}/out", [df.b.desc(), df.a])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = sorted((-(i % 7), i * 37 % 5000, "" if i % 3 == 0 else '"x, y"') for i in range(5000))
    assert read_text_parts(f"{root}/out") == ["a,b,c"] + [f"{a},{-b},{c}" for b, a, c in want]
    assert len(glob.glob(f"{root}/out/part-*")) == 1
    assert len(glob.glob(f"{root}/sorted rows/part-*")) > 1


@pytest.mark.parametrize("path,want", [
    ("gs://b/in/x.csv", "gs://b/out/"), ("/data/in/x.csv", "/data/out/"),
    ("file:/data/in/x.csv", "file:/data/out/"), ("/data/in/parts/", "/data/out/"),
])
def test_output_path(path, want):
    assert J.derive_output_path(path) == want


@pytest.mark.parametrize("path", ["in/x.csv", "x.csv", "./in/x.csv", "gs://b/x.csv", "/data/out/x.csv"])
def test_unsafe_output_path(path):
    with pytest.raises(J.UnsafeOutputPath):
        J.derive_output_path(path)


def test_quarantine_job(spark):
    root = write_files({"a.csv": b"order_id,product_id\n1,1\n1,2\n1,x\n\n2,1\n2,2\n"})
    base = os.path.dirname(os.path.dirname(root))
    report = J.run_csv_quarantine_job(spark, root, f"{base}/out", f"{base}/quarantine")
    assert (report.header_lines, report.record_count, report.malformed_lines) == (1, 4, 2)
    assert read_text_parts(f"{base}/out") == ["product1,product2,count", "1,2,2"]
    q = sorted((r["line_no"], r["value"]) for r in spark.read.parquet(f"{base}/quarantine").collect())
    assert q == [(4, "1,x"), (5, "")]


def test_unsafe_quarantine_is_refused(spark):
    root = write_files({"a.csv": b"1,1\n"})
    with pytest.raises(J.UnsafeOutputPath):
        J.run_csv_quarantine_job(spark, root, f"{root}-out", os.path.dirname(root))
    assert os.path.exists(os.path.join(root, "a.csv"))


def test_several_inputs_and_headers(spark):
    root = write_files({"in/a/x.csv": b"Ordine_ID,prodotto_id\n1,1\n1,2\n", "in/b/x.csv": b"1,3\n2,1\n", "in/b/y.csv": b"order_id,product_id\n2,2\n",
                        "in/c/unread.csv": b"1,9\n"})
    paths = [f"{root}/in/a", f"{root}/in/b"]
    report = J.run_csv_job(spark, paths)
    assert (report.output_path, report.record_count, report.header_lines) == (f"{root}/out/", 5, 2)
    assert read_text_parts(report.output_path) == ["product1,product2,count", "1,2,2", "1,3,1", "2,3,1"]
    with pytest.raises(J.MalformedInputError):
        J.run_csv_job(spark, paths, headers=["order_id,product_id"])
    with pytest.raises(J.UnsafeOutputPath):
        J.run_csv_job(spark, [f"{root}/in/a", f"{root}/in/b/x.csv"])
    with pytest.raises(J.UnsafeOutputPath):
        J.run_csv_job(spark, paths, f"{root}/in")


def test_submitted_command(tmp_path):
    """The command that the README shows, with the package shipped as an archive."""
    root = write_files({"in/parts/x.csv": b"codice,articolo\n1,1\n1,2\n"})
    package = os.path.dirname(os.path.dirname(os.path.dirname(J.__file__)))
    archive = shutil.make_archive(str(tmp_path / "basketry"), "zip", package, "basketry")
    (tmp_path / "csv_job.py").write_text("from basketry.plans.csv_job import main; main()")
    done = subprocess.run(
        [os.path.join(os.path.dirname(pyspark.__file__), "bin", "spark-submit"), "--master", "local[2]",
         "--conf", "spark.ui.enabled=false", "--py-files", archive, "csv_job.py", f"{root}/in/parts", "--header", "codice,articolo"],
        cwd=tmp_path, env=os.environ | {"PYSPARK_PYTHON": sys.executable}, capture_output=True, text=True, timeout=300)
    assert "record count: 2" in done.stdout, done.stderr[-2000:]
    assert read_text_parts(f"{root}/out") == ["product1,product2,count", "1,2,1"]
