"""Licence scans: MinHash bands over overlapping text windows, then exact containment.

Templates are retrieved by the smallest hashes of a window's shingles.  A band is a single
hash function, so a window that holds even a short notice shares a band with it almost surely:
at a Jaccard similarity of 0.2, 32 bands miss one window in a thousand, and notices overlap
several windows.  Retrieved templates are then compared shingle by shingle with the text around
the window, and the words that hold a licence's name and version must all be there in order.

Whole licence texts name other licences, which don't apply for that.  Where such a text begins, other
licences are ignored for as many words as it has; those before and after it still count.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .license_notices import LICENSE_TEXTS, NOTICES
from .storage import documents

SHINGLE_WORDS = 3
# Shingles in a window, and from one window to the next.
WINDOW = 14
STRIDE = 7
BANDS = 32


def shingles(text: Column) -> Column:
    """Hashes of all runs of three words; words are letters and digits, in lower case."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.get(F.transform(F.array(words), lambda w: F.zip_with(
        F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.xxhash64(a, b)),
        F.slice(w, 3, F.size(w)), lambda ab, c: F.when(c.isNotNull(), F.xxhash64(ab, c)))), F.lit(0))


def bands(own: Column) -> Column:
    """For each of the hash functions, the smallest hash of the shingles."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)),
                       lambda i: F.array_min(F.transform(own, lambda s: F.xxhash64(s, i))))


def joined(own: Column) -> Column:
    """Shingles as text, each between blanks, to look for runs of them."""
    return F.concat(F.lit(" "), F.array_join(own.cast("array<string>"), " "), F.lit(" "))


def templates(spark: SparkSession, notices: dict[str, list[str]], texts: dict[str, tuple[str, int]]) -> DataFrame:
    """``(license, notice, marks, covers, wanted, bands)`` of every notice of three words or more.

    ``marks`` are the runs of shingles of the words in braces, which need three words or more.
    ``covers`` is the length of the licence text that begins with the notice, or null.
    """
    known = [(name, text, None) for name, found in notices.items() for text in found]
    known += [(name, title, words) for name, (title, words) in texts.items()]
    rows = [(name, text, re.findall(r"\{(.*?)\}", text), covers) for name, text, covers in known]
    found = spark.createDataFrame(rows, "license string, notice string, marks array<string>, covers int")
    return (found.withColumn("marks", F.transform("marks", lambda m: joined(shingles(m))))
            .withColumn("wanted", F.array_distinct(F.filter(shingles(F.col("notice")), lambda s: s.isNotNull())))
            .where(F.size("wanted") > 0).withColumn("bands", bands(F.col("wanted"))))


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, least: float = 0.8,
                  texts: dict[str, tuple[str, int]] = LICENSE_TEXTS) -> DataFrame:
    """Licence notices in whole texts: ``(doc_id, license, containment, word)``.

    There is one row for each document and licence whose best-matching notice has ``least`` of its
    shingles in the text, and all its words in braces; ``word`` is where the first such window begins.
    What a whole licence text says of other licences doesn't count.  Case and punctuation
    don't count either.  Null, empty and very short texts have no notice.  Repeated rows count once.
    ``notices`` and ``texts``, the beginnings of whole licence texts, are parameters of fixed size, so
    their table is broadcast.
    """
    known = templates(docs.sparkSession, notices, texts)
    wanted = sorted({s for row in known.select("wanted").collect() for s in row[0]})
    # a text without a single shingle of any notice can't hold one
    candidates = (docs.select("doc_id", shingles(F.col("text")).alias("own"))
                  .where(F.arrays_overlap("own", F.array(*map(F.lit, wanted)) if wanted else F.array().cast("array<bigint>"))))
    starts = F.sequence(F.lit(1), F.greatest(F.size("own"), F.lit(1)), F.lit(STRIDE))
    windows = (candidates.select("doc_id", "own", F.explode(starts).alias("start"))
               .withColumn("inner", F.filter(F.slice("own", F.col("start"), WINDOW), lambda s: s.isNotNull()))
               .where(F.size("inner") > 0))
    keys = known.select("license", "marks", "covers", "wanted", F.posexplode("bands").alias("band", "value"))
    retrieved = (windows.select("doc_id", "own", "start", F.posexplode(bands(F.col("inner"))).alias("band", "value"))
                 .join(F.broadcast(keys), ["band", "value"]))
    length = F.size("wanted")
    begin = F.greatest(F.col("start") - length, F.lit(1))
    near = F.slice("own", begin, F.col("start") - begin + WINDOW + length)
    found = (retrieved.withColumn("containment", F.size(F.array_intersect("wanted", near)) / length)
             .where(F.col("containment") >= least)
             .where(F.forall("marks", lambda m: F.contains(joined(near), m)))
             .select("doc_id", "license", "containment", "start", "covers"))
    # the licence text that began last before a notice, and where it ends
    whole = F.when(F.col("covers").isNotNull(), F.struct("license", (F.col("start") + F.col("covers")).alias("end")))
    before = Window.partitionBy("doc_id").orderBy("start", F.col("covers").desc_nulls_last())
    inside = (F.col("whole.license") != F.col("license")) & (F.col("start") < F.col("whole.end"))
    return (found.withColumn("whole", F.last(whole, ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, 0)))
            .where(~F.coalesce(inside, F.lit(False))).groupBy("doc_id", "license")
            .agg(F.max("containment").alias("containment"), (F.min("start") - 1).alias("word")))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(documents(spark, base, "doc_id", "text"))
