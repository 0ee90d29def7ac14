"""Cleaning of free-text names (catalog product names, region codes).

Unicode normalisation (NFC) has no built-in Spark function, so it is one small vectorised
pandas UDF over Arrow batches.  Trimming, white-space collapsing and lower-casing stay in
JVM expressions.  ``(?U)\\s`` is Java's Unicode white space, so non-breaking spaces count.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each string; nulls stay null."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_spaces(c: Column) -> Column:
    """Trim white space at both ends and turn every inner run of it into one space."""
    trimmed = F.regexp_replace(c, r"(?U)\A\s+|\s+\z", "")
    return F.regexp_replace(trimmed, r"(?U)\s+", " ")


def clean_name(name: Column | str) -> Column:
    """Display name: NFC form, trimmed, inner white space collapsed; case kept."""
    return collapse_spaces(nfc(_col(name)))


def match_key(name: Column | str) -> Column:
    """Matching key: the clean name in lower case, so case, blanks and accents' form don't matter."""
    return F.lower(clean_name(name))


def clean_code(code: Column | str) -> Column:
    """A code (such as a region) in NFC form, trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(nfc(_col(code)), r"(?U)\A\s+|\s+\z", ""))
