"""Phrase search: which lines of running text use given words or phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USAGE = "n_lines", "line_id"


def phrase_usage(phrases: DataFrame, lines: DataFrame) -> DataFrame:
    """(language, phrase, n_lines, line_id) for each of ``phrases`` that some line uses.

    ``phrases`` has language and phrase, an array of tokens; ``lines`` has language, line_id and tokens.
    A line uses a phrase if the phrase's tokens stand in it one after the other. ``line_id`` is the
    shortest such line's, ties to the lowest.

    A single token's lines are counted where they are read, so common tokens never form pairs. A longer
    phrase only meets the lines that have its rarest token, and there only the place where it would have to start.
    """
    # Lines are compared by length, then id.
    best = F.min(F.struct("n_tokens", "line_id"))
    postings = lines.select("language", "line_id", F.size("tokens").alias("n_tokens"), F.posexplode("tokens").alias("place", "token"))
    tokens = (postings.select("language", "token", "line_id", "n_tokens").distinct()
              .groupBy("language", "token").agg(F.count("*").alias("n_lines"), best.alias("best")))
    phrases = phrases.select("language", "phrase").where(F.size("phrase") > 0).distinct()
    single = (phrases.where(F.size("phrase") == 1).withColumn("token", F.col("phrase")[0])
              .join(tokens, ["language", "token"]).select("language", "phrase", "n_lines", "best"))

    parts = phrases.where(F.size("phrase") > 1).select("language", "phrase", F.posexplode("phrase").alias("offset", "token"))
    rarest = (parts.join(tokens, ["language", "token"]).groupBy("language", "phrase")
              .agg(F.count("*").alias("known"), F.min(F.struct("n_lines", "offset", "token")).alias("rarest"))
              .where(F.col("known") == F.size("phrase"))
              .select("language", "phrase", "rarest.offset", "rarest.token"))
    start = F.col("place") - F.col("offset")
    candidates = (postings.join(rarest, ["language", "token"]).where((start >= 0) & (start + F.size("phrase") <= F.col("n_tokens")))
                  .select("language", "line_id", "phrase", start.alias("start")))
    found = (candidates.join(lines.select("language", "line_id", "tokens"), ["language", "line_id"])
             .where(F.slice("tokens", F.col("start") + 1, F.size("phrase")) == F.col("phrase"))
             .select("language", "phrase", "line_id", F.size("tokens").alias("n_tokens")).distinct())
    longer = found.groupBy("language", "phrase").agg(F.count("*").alias("n_lines"), best.alias("best"))
    return single.unionByName(longer).select("language", "phrase", "n_lines", "best.line_id")
