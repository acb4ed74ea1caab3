"""Text helpers: word tokens as a search engine's standard analyzer splits them, and NFC."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.functions.alerts import col_or_name

# A token is a maximal run of Unicode letters, digits and underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def word_tokens(c: Column | str) -> Column:
    """Distinct lower-cased word tokens of a text (null stays null)."""
    return F.array_distinct(F.regexp_extract_all(F.lower(col_or_name(c)), F.lit(WORD_PATTERN), 0))


def shares_token(c: Column | str, query: str) -> Column:
    """True when the text and the query have a token in common; null text never matches."""
    return F.coalesce(F.arrays_overlap(word_tokens(c), word_tokens(F.lit(query))), F.lit(False))


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC normalization (composes decomposed accents); Spark has no built-in for it."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else t)
