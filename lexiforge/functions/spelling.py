"""One spelling for words that people typed, and their order in a dictionary."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: First words that a dictionary passes over, per language.
PASSED_OVER = {"de": {"der", "die", "das", "sich"}, "en": {"the", "a", "an", "to"}}


def clean_spelling(text: str | None) -> str | None:
    """``text`` with composed characters and single spaces; None if nothing is left."""
    return " ".join(unicodedata.normalize("NFC", text or "").split()) or None


def dictionary_key(language: str, word: str) -> str:
    """What a dictionary sorts ``word`` by: no article, capitals or accents, and ß as ss."""
    first, _, rest = word.lower().partition(" ")
    kept = rest if rest and first in PASSED_OVER.get(language, ()) else word.lower()
    return "".join(c for c in unicodedata.normalize("NFD", kept.replace("ß", "ss")) if not unicodedata.category(c).startswith("M"))


@F.pandas_udf(StringType())
def clean_spelling_column(texts: pd.Series) -> pd.Series:
    return texts.map(clean_spelling)


@F.pandas_udf(StringType())
def dictionary_key_column(languages: pd.Series, words: pd.Series) -> pd.Series:
    return pd.Series([dictionary_key(*x) for x in zip(languages, words)], dtype=object)
