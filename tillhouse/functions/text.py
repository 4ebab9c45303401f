"""String checks and normalization for lines and labels."""

import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only spaces."""
    return F.ltrim(text) == ""


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so that non-ASCII letters are never mapped to ASCII."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_label(label: Column) -> Column:
    """Normalize a label to lowercase NFC, and collapse and trim its whitespace.

    Uses a pandas UDF because Spark has no Unicode normalization, so apply it to distinct labels.
    """

    @F.pandas_udf("string")
    def to_lowercase_nfc(labels: pd.Series) -> pd.Series:
        return labels.str.normalize("NFC").str.lower()

    return F.trim(F.regexp_replace(to_lowercase_nfc(label), r"[ \t\r\n]+", " "))
