"""Cleaning and enrichment of staged vocabulary rows.

Per-word and per-pair features (frequency, distance) depend only on
(language, word) and (word, translation). They are computed once per distinct key
and joined back, so the Python distance helper sees each pair once however often
the pair was staged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiforge.functions.similarity import distance_from_matched, matched_chars
from lexiforge.functions.text import is_filled, number_char, round_significant, tokens
from lexiforge.schemas import STAGED_KEY

PAYLOAD = ("word", "translation", "category")


def _missing(c: str, na_tokens: Sequence[str]):
    col = F.col(c)
    cond = col.isNull() | (col == F.lit(""))
    if na_tokens:
        cond = cond | col.isin(list(na_tokens))
    return cond


def complete_rows(raw: DataFrame, na_tokens: Sequence[str] = ()) -> DataFrame:
    """Rows whose word, translation and category are all present."""
    cond = None
    for c in PAYLOAD:
        keep = ~_missing(c, na_tokens)
        cond = keep if cond is None else cond & keep
    return raw.where(cond)


def incomplete_rows(raw: DataFrame, na_tokens: Sequence[str] = ()) -> DataFrame:
    """Rows with a missing cell, tagged with the first missing column."""
    reason = F.when(_missing("word", na_tokens), F.lit("word"))
    reason = reason.when(_missing("translation", na_tokens), F.lit("translation"))
    reason = reason.when(_missing("category", na_tokens), F.lit("category"))
    return raw.withColumn("missing_column", reason).where(F.col("missing_column").isNotNull())


def collapse_repeats(rows: DataFrame, by: Sequence[str] = STAGED_KEY) -> DataFrame:
    """One row per staged key with the smallest pos and the number of rows collapsed.

    Few staged rows repeat, so collapsing them before they are dealt out would only fill the
    memory of the reading tasks. They are dealt out by ``by``, columns of the key, and each part is collapsed at once."""
    return (rows.repartition(*by).groupBy(*STAGED_KEY)
            .agg(F.min("pos").alias("pos"), F.count(F.lit(1)).alias("n_rows")))


def clean_raw_rows(raw: DataFrame, na_tokens: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) of a staged raw table."""
    clean = collapse_repeats(complete_rows(raw, na_tokens))
    clean = clean.select(*STAGED_KEY[:4], "pos", "translation", "word", "category", "n_rows")
    return clean, incomplete_rows(raw, na_tokens)


def word_lengths(words: DataFrame) -> DataFrame:
    """(language, word, number_char) for distinct non-null words."""
    return (words.where(F.col("word").isNotNull()).select("language", "word").distinct()
            .withColumn("number_char", number_char("word")))


def word_frequencies(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Frequency of each distinct (language, word).

    Tokens are looked up in the lexicon of the same language; the phrase frequency
    is ``1 / sum(1 / f)`` over its tokens (repeats counted), rounded to three
    significant digits, and 0 when the word has no token or any token is unknown.
    """
    distinct_words = words.where(F.col("word").isNotNull()).select("language", "word").distinct()
    exploded = distinct_words.select(
        "language", "word", F.explode_outer(tokens("word")).alias("token"))
    lex = lexicon.select("language", "token", F.col("frequency").alias("token_frequency"))
    joined = exploded.join(lex, ["language", "token"], "left")
    agg = joined.groupBy("language", "word").agg(
        F.count("token").cast("int").alias("n_tokens"),
        F.count("token_frequency").cast("int").alias("n_known"),
        F.sum(F.lit(1.0) / F.col("token_frequency")).alias("inverse_sum"),
    )
    known = (F.col("n_tokens") > 0) & (F.col("n_known") == F.col("n_tokens"))
    return agg.select(
        "language", "word", "n_tokens", "n_known",
        F.when(known, round_significant(F.lit(1.0) / F.col("inverse_sum"))).otherwise(F.lit(0.0))
        .cast("double").alias("frequency"))


def pair_distances(pairs: DataFrame) -> DataFrame:
    """(word, translation, matched, similarity_score) for distinct non-null pairs."""
    distinct_pairs = (pairs.where(F.col("word").isNotNull() & F.col("translation").isNotNull())
                      .select("word", "translation").distinct())
    with_matched = distinct_pairs.withColumn("matched", matched_chars("word", "translation"))
    return with_matched.withColumn(
        "similarity_score",
        distance_from_matched(F.col("matched"), F.col("word"), F.col("translation")).cast("double"))


def pair_features(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Features of each distinct (language, word, translation): number_char,
    frequency and similarity_score.

    One pipeline from one aggregate: the distinct triples get their distance (the
    Python helper runs once per triple), then their tokens are exploded, looked up
    in the lexicon and folded back per triple. Only the small distinct-triple and
    token sets are shuffled."""
    triples = rows.select("language", "word", "translation").distinct()
    scored = triples.withColumn("_matched", matched_chars("word", "translation"))
    exploded = scored.select("language", "word", "translation", "_matched",
                             F.explode_outer(tokens("word")).alias("token"))
    lex = lexicon.select("language", "token", F.col("frequency").alias("_f"))
    folded = (exploded.join(lex, ["language", "token"], "left")
              .groupBy("language", "word", "translation")
              .agg(F.first("_matched").alias("_matched"), F.count("token").alias("_n"),
                   F.count("_f").alias("_k"), F.sum(F.lit(1.0) / F.col("_f")).alias("_inv")))
    known = (F.col("_n") > 0) & (F.col("_k") == F.col("_n"))
    return folded.select(
        "language", "word", "translation", number_char("word").alias("number_char"),
        F.when(known, round_significant(F.lit(1.0) / F.col("_inv"))).otherwise(F.lit(0.0))
        .cast("double").alias("frequency"),
        distance_from_matched(F.col("_matched"), F.col("word"), F.col("translation"))
        .cast("double").alias("similarity_score"))


ENRICHED_COLUMNS = ["language", "scrap_url", "file_name", "staged_date", "pos", "translation",
                    "word", "category", "number_char", "frequency", "similarity_score"]


def enrich(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Clean staged rows and add number_char, frequency and similarity_score."""
    complete = complete_rows(raw)
    # Partition once on the feature key: the collapse (a finer key) and the join
    # with the features both run on that layout, so the staged rows move only once.
    clean = collapse_repeats(complete, ["language", "word", "translation"])
    features = pair_features(complete, lexicon)
    return clean.join(features, ["language", "word", "translation"], "left").select(*ENRICHED_COLUMNS)


def staged_pairs(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct ``columns`` of complete staged rows (word, translation, category filled)."""
    cond = is_filled("word") & is_filled("translation") & is_filled("category")
    return raw.where(cond).select(*columns).distinct()
