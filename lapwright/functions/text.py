"""Text expressions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, pandas_udf, regexp_replace, trim


def quoted(name: str) -> str:
    """Escape and backtick-quote a name so Spark parses it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC. Uses a pandas UDF because Spark has no built-in equivalent."""

    @pandas_udf("string")
    def to_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return to_nfc(text)


def folded_name(name: Column) -> Column:
    """Normalize a name's case, ASCII whitespace and Unicode form, preserving accents."""
    return trim(regexp_replace(lower(normalize_nfc(name)), r"\s+", " "))


def normalize_text(text: Column) -> Column:
    """Normalize text to space-separated words and numbers in lowercase NFC. Null becomes an empty string."""
    words = regexp_replace(lower(normalize_nfc(text)), r"[^\p{L}\p{M}\p{N}]+", " ")
    return coalesce(trim(words), lit(""))
