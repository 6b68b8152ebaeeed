"""Reference works made from the published words, and the history of the lists they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiforge.functions.spelling import clean_spelling_column, dictionary_key_column
from lexiforge.operators.ranking import global_rank
from lexiforge.plans.page_jobs import ok_pages, page_pairs
from lexiforge.plans.word_jobs import published_words
from lexiforge.sources.tables import load


def compile_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published word once per language, in dictionary order, with all its translations and lists.

    Spellings that differ only in white space or in how accents are encoded are one word. Articles and
    accents don't count for the order, so 'Äpfel' and 'der Apfelbaum' stand between 'Apfel' and 'Zug'."""
    records = published_words(load(spark, tables_dir, "word_store")).select(
        "language", clean_spelling_column("word").alias("word"), clean_spelling_column("french").alias("french"), "category")
    entries = records.where("word is not null and french is not null").groupBy("language", "word").agg(
        F.sort_array(F.collect_set("french")).alias("translations"), F.sort_array(F.collect_set("category")).alias("categories"))
    keyed = entries.withColumn("key", dictionary_key_column("language", "word"))
    ranked = global_rank(keyed, [F.col("language"), F.col("key"), F.col("word")], "place")
    first = ranked.groupBy("language").agg(F.min("place").alias("first"))
    return ranked.join(F.broadcast(first), "language").select(
        "language", (F.col("place") - F.col("first") + 1).cast("long").alias("rank"), "word", "translations", "categories")


def german_english_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """German and English words with at least one French translation in common, and those translations.

    Articles stay, and French is compared in lower case."""
    store = load(spark, tables_dir, "word_store")

    def words(column: str) -> DataFrame:
        known = store.where(F.col(column).isNotNull() & F.col("french").isNotNull()).select(column, "french").distinct()
        return known.select(clean_spelling_column(column).alias(column), F.lower(clean_spelling_column("french")).alias("french")).dropna().distinct()

    return words("german").join(words("english"), "french").groupBy("german", "english").agg(F.sort_array(F.collect_set("french")).alias("translations"))


def list_word_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each word pair stood on each list page.

    A period runs over successive successful fetches that have the pair, and ends when the next one lacks it. It is open
    (``valid_to`` is null) if the page's latest fetch has the pair. Failed fetches say nothing."""
    snapshots = load(spark, tables_dir, "page_snapshots")
    in_order = Window.partitionBy("url").orderBy("fetched_at", "snapshot_id")
    fetches = snapshots.where("http_status = 200").select("snapshot_id", "url", "fetched_at").dropDuplicates(["snapshot_id"]).select(
        "snapshot_id", "fetched_at", F.row_number().over(in_order).alias("place"), F.lead("fetched_at").over(in_order).alias("next_at"))
    pairs, _ = page_pairs(ok_pages(snapshots))
    pair = ["url", "translation", "word"]
    seen = pairs.select("snapshot_id", *pair).distinct().join(fetches, "snapshot_id")
    # Places and their numbering run in step as long as no fetch lacks the pair.
    run = F.col("place") - F.row_number().over(Window.partitionBy(*pair).orderBy("place"))
    return seen.withColumn("run", run).groupBy(*pair, "run").agg(
        F.min_by("snapshot_id", "place").alias("first_snapshot_id"), F.min_by("fetched_at", "place").alias("valid_from"),
        F.max_by("next_at", "place").alias("valid_to"), F.count("*").alias("n_fetches")).drop("run")


# Reference SQL (DuckDB): every pair of records with an equal translation.
GERMAN_ENGLISH_PAIRS_SQL = r"""
WITH w AS (SELECT nullif(trim(regexp_replace(nfc_normalize(german), '[\s\x{85}\p{Z}]+', ' ', 'g')), '') AS german,
                  nullif(trim(regexp_replace(nfc_normalize(english), '[\s\x{85}\p{Z}]+', ' ', 'g')), '') AS english,
                  lower(nullif(trim(regexp_replace(nfc_normalize(french), '[\s\x{85}\p{Z}]+', ' ', 'g')), '')) AS french FROM word_store)
SELECT g.german, e.english, list_sort(list(DISTINCT g.french)) AS translations
FROM w g JOIN w e ON g.french = e.french WHERE g.german IS NOT NULL AND e.english IS NOT NULL GROUP BY ALL
"""
