"""Word-frequency lexicon jobs and approximate statistics of the staged vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.functions.text import is_filled, tokens
from lexiforge.operators import vocabulary as voc
from lexiforge.session import run_folder
from lexiforge.sources.tables import load


def corpus_tokens(lines: DataFrame) -> DataFrame:
    """(language, token) per running token: language lower-cased and trimmed, lines
    without a language skipped, every line counted (repeats included)."""
    return (lines.where(F.col("language").isNotNull())
            .select(F.lower(F.trim("language")).alias("language"), F.explode(tokens("text")).alias("token")))


def token_counts(lines: DataFrame) -> DataFrame:
    """(language, token, n): a hash aggregate whose map-side partial step collapses
    common tokens before the shuffle."""
    return corpus_tokens(lines).groupBy("language", "token").agg(F.count(F.lit(1)).alias("n"))


def lexicon_from_counts(counts: DataFrame) -> DataFrame:
    """Add each language's total and the share n / total."""
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    return (counts.join(totals, "language")
            .select("language", "token", F.col("n").cast("long").alias("n"),
                    F.col("total").cast("long").alias("total"),
                    (F.col("n") / F.col("total")).alias("frequency")))


def build_frequency_lexicon(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per (language, token) share of all tokens of the corpus, written as a table
    partitioned by language."""
    lexicon = lexicon_from_counts(token_counts(load(spark, tables_dir, "corpus_lines")))
    out = f"{out_dir or run_folder(spark, 'build_frequency_lexicon')}/lexicon"
    lexicon.write.mode("overwrite").partitionBy("language").parquet(out)
    return spark.read.parquet(out).select("language", "token", "n", "total", "frequency")


def approx_distinct_words(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct words per (language, category) from HyperLogLog sketches.

    Sketches merge map-side, so a category holding most rows costs one small sketch
    per task, not its rows. Below the sketch's exact-list range the estimate is
    the exact count; it is rounded to a whole number of words."""
    raw = load(spark, tables_dir, "raw_vocab")
    rows = raw.where(is_filled("word") & is_filled("translation") & is_filled("category"))
    return rows.groupBy("language", "category").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k))).cast("double").alias("approx_words"))


def approx_top_tokens(spark: SparkSession, tables_dir: str, k: int = 20, tracked: int = 200_000) -> DataFrame:
    """The k most frequent tokens per corpus language, from frequent-item sketches.

    Each task counts at most ``tracked`` tokens per language and drops the rarest when they are more;
    the sketches merge to one, so neither the text nor its vocabulary is shuffled. A count is short by at most
    about 3 in ``tracked`` of all tokens of the language."""
    tokens_ = corpus_tokens(load(spark, tables_dir, "corpus_lines"))
    top = tokens_.groupBy("language").agg(F.expr(f"approx_top_k(token, {int(k)}, {int(tracked)})").alias("top"))
    by_count = F.array_sort(F.transform("top", lambda t: F.struct((-t["count"]).alias("n"), t["item"].alias("token"))))
    return (top.select("language", F.posexplode(by_count).alias("rank", "t"))
            .select("language", (F.col("rank") + 1).alias("rank"), "t.token", (-F.col("t.n")).cast("double").alias("n")))


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of word length and distance per language from Spark's mergeable
    quantile summaries (rank error about 1 / accuracy of n)."""
    raw = load(spark, tables_dir, "raw_vocab")
    lexicon = load(spark, tables_dir, "lexicon")
    enriched = voc.enrich(raw, lexicon)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = enriched.groupBy("language").agg(
        F.percentile_approx(F.col("number_char").cast("double"), qs, accuracy).alias("_l"),
        F.percentile_approx("similarity_score", qs, accuracy).alias("_s"))
    zipped = agg.select("language", F.explode(F.arrays_zip(qs.alias("q"), F.col("_l"), F.col("_s"))).alias("_z"))
    return zipped.select("language", F.col("_z.q").alias("q"),
                         F.col("_z._l").alias("length_q"), F.col("_z._s").alias("similarity_q"))


# Reference SQL (DuckDB) for the corpus lexicon.
BUILD_FREQUENCY_LEXICON_SQL = """
WITH t AS (SELECT lower(trim(language)) AS language,
                  unnest(regexp_extract_all(replace(lower(text), 'ß', 'ss'), '\\p{L}+')) AS token
           FROM corpus_lines WHERE language IS NOT NULL),
c AS (SELECT language, token, count(*) AS n FROM t GROUP BY ALL)
SELECT language, token, n, sum(n) OVER (PARTITION BY language)::BIGINT AS total,
       n / sum(n) OVER (PARTITION BY language) AS frequency
FROM c
"""
