"""Distance between a word and its translation.

The score is ``1 - 2M / (len(word) + len(translation))`` where M is the number of
characters matched by the Ratcliff/Obershelp procedure: take the longest common
block (ties to the earliest start in the word, then in the translation), add its
length and recurse on the parts left and right of it. For translations of 200 or
more characters, characters that occur more than ``len // 100 + 1`` times cannot
start a block (blocks may still extend over them). This is exactly what the
standard library's ``difflib.SequenceMatcher(None, word, translation)`` computes,
so the per-pair work is a small Arrow-batched helper around it; callers feed it
distinct (word, translation) pairs, never whole documents.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.IntegerType())
def matched_chars(words: pd.Series, translations: pd.Series) -> pd.Series:
    """Ratcliff/Obershelp matched-character count of each word against its translation."""
    from difflib import SequenceMatcher

    out = []
    for word, translation in zip(words, translations):
        if word is None or translation is None:
            out.append(None)
            continue
        blocks = SequenceMatcher(None, word, translation).get_matching_blocks()
        out.append(sum(block.size for block in blocks))
    return pd.Series(out, dtype="Int32")


def distance_from_matched(matched: Column, word: Column, translation: Column) -> Column:
    """``1 - 2M / (len(word) + len(translation))``; 0 when both are empty."""
    total = F.length(word) + F.length(translation)
    return F.when(total == 0, F.lit(0.0)).otherwise(
        F.lit(1.0) - (F.lit(2.0) * matched) / total)
