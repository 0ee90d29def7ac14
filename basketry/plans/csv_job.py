"""The CSV co-purchase job: purchase CSV files in, one ranked pair-count CSV out.

``run_csv_job`` reads ``order_id,product_id`` lines (line numbers kept, so a header is only
recognised on line 1), validates every line, and only if none is malformed writes one CSV
file ``product1,product2,count`` ranked by count, product1, product2, replacing the output
folder.  Validation runs as its own pass before anything is written, so a failing run leaves
earlier output intact.  The record count is the number of valid data lines, repeats included.

``run_csv_quarantine_job`` is the tolerant form: malformed lines are written with their file
and line number to a quarantine table and the pairs are counted from the valid lines.

Both take one input path or several, and the headers that the files may start with.

The output folder is by default the input path minus its last two segments plus ``/out/``; several
inputs must agree on it.  Relative inputs are refused, and so are outputs in another bucket or above
an input.
"""

from __future__ import annotations

import argparse
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import lines as LN
from ..operators import pairs as P
from ..session import materialize
from ..sources.csv_sink import read_csv, write_single_csv
from ..sources.text import scan_numbered_lines

# Headers that the strict job skips on line 1, in English and in Italian.
JOB_HEADERS = ("order_id,product_id", "ordine_id,prodotto_id")
RESULT_SCHEMA = "product1 INT, product2 INT, count INT"
QUARANTINE_RESULT_SCHEMA = "product1 INT, product2 INT, count BIGINT"
# How many malformed lines an error message quotes.
QUOTED_ERRORS = 5


class MalformedInputError(ValueError):
    """Raised when the strict job finds malformed lines; nothing has been written."""


class UnsafeOutputPath(ValueError):
    """Raised for an output folder that could escape to the root, change bucket or hold the input."""


def _split(path: str) -> list[str]:
    parts = path.split("/")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _authority(path: str) -> str | None:
    if "://" not in path:
        return None
    scheme, rest = path.split("://", 1)
    return scheme + "://" + rest.split("/", 1)[0] + "/"


def _inputs(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def derive_output_path(input_paths: str | Sequence[str]) -> str:
    """The input path minus its last two segments, plus ``/out/``; unsafe results refused."""
    found = sorted({"/".join(_split(path)[:-2]) + "/out/" for path in _inputs(input_paths)})
    if len(found) != 1:
        raise UnsafeOutputPath(f"the inputs lead to {len(found)} output folders {found}; name one")
    check_output_path(input_paths, found[0])
    return found[0]


def check_output_path(input_paths: str | Sequence[str], output_path: str) -> None:
    """Refuse relative inputs, and outputs in another bucket or above an input."""
    for input_path in _inputs(input_paths):
        _check_output_path(input_path, output_path)


def _check_output_path(input_path: str, output_path: str) -> None:
    if not re.match(r"([A-Za-z][\w+.-]*:)?/", input_path):
        raise UnsafeOutputPath(f"input {input_path!r} is relative")
    auth = _authority(input_path)
    if auth is not None and not output_path.startswith(auth):
        raise UnsafeOutputPath(f"output {output_path!r} leaves the input's bucket {auth!r}")
    out_dir = output_path.rstrip("/") + "/"
    if (input_path.rstrip("/") + "/").startswith(out_dir):
        raise UnsafeOutputPath(f"output {output_path!r} holds the input {input_path!r}")


@dataclass
class CsvJobReport:
    """Where the job wrote and how many lines of each kind it read."""

    output_path: str
    record_count: int
    header_lines: int
    malformed_lines: int
    quarantine_path: str | None = None


def _kind_counts(classified: DataFrame) -> dict[str, int]:
    rows = classified.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()
    counts = {LN.HEADER: 0, LN.DATA: 0, LN.MALFORMED: 0}
    counts.update({r["kind"]: r["n"] for r in rows})
    return counts


def _ranked_pairs(classified: DataFrame) -> DataFrame:
    purchases = (classified.where(F.col("kind") == LN.DATA)
                 .select(F.col("order_id").cast("long"), F.col("product_id").cast("long")))
    return P.pair_counts(purchases)


def read_purchase_lines(spark: SparkSession, input_paths: str | Sequence[str],
                        headers: Sequence[str] = LN.HEADERS) -> DataFrame:
    """Numbered, classified lines of the purchase CSV files under the input paths.

    ``file_name`` is relative to the input path if there is only one and it is a folder.
    """
    paths = _inputs(input_paths)
    numbered = scan_numbered_lines(spark, paths, root=paths[0] if len(paths) == 1 else None)
    return LN.classify_frame(numbered, headers=headers)


def run_csv_job(spark: SparkSession, input_paths: str | Sequence[str], output_path: str | None = None,
                headers: Sequence[str] = JOB_HEADERS) -> CsvJobReport:
    """The strict job; raises ``MalformedInputError`` before writing if any line is malformed.

    Line 1 of a file is skipped if it starts with one of ``headers``.
    """
    output_path = output_path or derive_output_path(input_paths)
    check_output_path(input_paths, output_path)
    classified = materialize(read_purchase_lines(spark, input_paths, headers))
    counts = _kind_counts(classified)
    if counts[LN.MALFORMED]:
        bad = (classified.where(F.col("kind") == LN.MALFORMED)
               .select("file_name", "line_no").limit(QUOTED_ERRORS).collect())
        where = ", ".join(f"{r['file_name']}:{r['line_no']}" for r in bad)
        raise MalformedInputError(f"{counts[LN.MALFORMED]} malformed lines, e.g. {where}")
    result = P.pair_result_table(_ranked_pairs(classified), id_type="int", count_type="int")
    write_single_csv(result, output_path, P.rank_order())
    return CsvJobReport(output_path, counts[LN.DATA], counts[LN.HEADER], 0)


def run_csv_quarantine_job(spark: SparkSession, input_paths: str | Sequence[str], output_path: str,
                           quarantine_path: str, headers: Sequence[str] = LN.HEADERS) -> CsvJobReport:
    """The tolerant job: pairs from valid lines, malformed lines written to quarantine."""
    check_output_path(input_paths, output_path)
    check_output_path(input_paths, quarantine_path)
    classified = materialize(read_purchase_lines(spark, input_paths, headers))
    (classified.where(F.col("kind") == LN.MALFORMED)
     .select("file_name", "line_no", "value")
     .write.mode("overwrite").parquet(quarantine_path))
    result = P.pair_result_table(_ranked_pairs(classified), id_type="int", count_type="long")
    write_single_csv(result, output_path, P.rank_order())
    counts = _kind_counts(classified)
    return CsvJobReport(output_path, counts[LN.DATA], counts[LN.HEADER], counts[LN.MALFORMED],
                        quarantine_path)


def read_job_output(spark: SparkSession, output_path: str, schema: str = RESULT_SCHEMA) -> DataFrame:
    """The job's CSV output read back with its schema."""
    return read_csv(spark, output_path, schema)


def main(argv: list[str] | None = None) -> None:
    """Run the strict job from the command line; the README shows how to submit it."""
    parser = argparse.ArgumentParser(description="Count the orders behind each pair of products.")
    parser.add_argument("inputs", nargs="+", help="files or folders with order_id,product_id lines")
    parser.add_argument("--output", help="folder of the result; by default derived from the inputs")
    parser.add_argument("--header", action="append", help="a header that files may start with")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("copurchase-csv-job").getOrCreate()
    report = run_csv_job(spark, args.inputs, args.output, args.header or JOB_HEADERS)
    print(f"output: {report.output_path}")
    print(f"record count: {report.record_count}")


if __name__ == "__main__":
    main()
