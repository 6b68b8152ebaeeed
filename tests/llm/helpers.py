"""Small tables for the tests of the corpus operators."""

import random
import tempfile

SYLLABLES = ["ba", "do", "ki", "lu", "me", "no", "pra", "ste", "tu", "vin"]


def prose(seed, n):
    """Made-up words, so that texts are unlike each other."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def documents(spark, rows):
    """Rows of (doc_id, text[, lang[, source]]), with an extra column whose name operators use too."""
    full = [(*r, *(("en", "s1")[len(r) - 2:]), 7) for r in rows]
    return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, key int")


def folder_with(**tables):
    """A data folder with the given tables."""
    path = tempfile.mkdtemp(prefix="run-tables-")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return path
