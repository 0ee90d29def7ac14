"""Bounded samples of labelled documents to fit models on.

Which documents belong to a sample is decided on the narrow labels table, so that only texts of
the sample are ever moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

# Labels kept for each document wanted: some name texts that are held out, missing or too long.
SPARE = 3
_TURNS = 1 << 30


def held_out_fold(key: str, folds: int, fold: int = 0) -> Column:
    """Whether a row's key falls into the fold that training never sees."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def labelled_documents(spark: SparkSession, base: str, docs: DataFrame, label: str, wanted: int) -> DataFrame:
    """``doc_id``, ``text`` and label of about ``SPARE * wanted`` documents of each label 0 and 1, or of all.

    Labels are thinned by a hash of the id before they meet the texts.  What is left of them is
    bounded by ``wanted`` and broadcast, so the texts are read once and not shuffled.
    """
    labels = read_table(spark, base, "labels", "doc_id", label).where(f"{label} in (0, 1)")
    sizes = {x[label]: x["count"] for x in labels.groupBy(label).count().collect()}
    turn = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(_TURNS))
    upto = F.lit(_TURNS)
    for value, size in sizes.items():
        upto = F.when(F.col(label) == value, int(_TURNS * min(1.0, SPARE * wanted / size))).otherwise(upto)
    return docs.select("doc_id", "text").join(F.broadcast(labels.where(turn < upto)), "doc_id")


def sampled_texts(labelled: DataFrame, label: str, wanted: int, longest: int) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``wanted`` rows of each label 0 and 1, the same ones in every run.

    Rows without label or text and texts of more than ``longest`` bytes are left out.
    """
    first = Window.partitionBy(label).orderBy("turn", "text")
    rows = (labelled.where(f"{label} in (0, 1) and octet_length(text) between 1 and {longest}")
            .select("text", label, F.xxhash64("doc_id", "text").alias("turn"))
            .withColumn("place", F.row_number().over(first)).where(F.col("place") <= wanted)
            .orderBy(label, "place").collect())
    return [x["text"] for x in rows], [x[label] for x in rows]
