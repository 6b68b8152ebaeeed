"""Jobs that turn the published words into material for learners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.functions.text import tokens
from lexiforge.operators.phrases import phrase_usage
from lexiforge.sources.tables import load


def published_words(word_store: DataFrame) -> DataFrame:
    """The store's records with language and word; those with neither word column set are left out."""
    return word_store.select(
        "*", F.when(F.col("german").isNotNull(), "de").otherwise("en").alias("language"),
        F.coalesce("german", "english").alias("word")).where(F.col("word").isNotNull())


def example_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every published word the number of corpus lines that use it and the shortest of them.

    Case, punctuation and white space don't matter; a word that no line uses has none."""
    words = published_words(load(spark, tables_dir, "word_store")).select("language", "word").distinct()
    words = words.withColumn("phrase", tokens("word"))
    corpus = load(spark, tables_dir, "corpus_lines")
    lines = corpus.select(F.lower(F.trim("language")).alias("language"), "line_id", tokens("text").alias("tokens"))
    usage = phrase_usage(words, lines.where(F.col("language").isNotNull()))
    texts = corpus.select("line_id", "text").join(usage.select("line_id").distinct(), "line_id", "left_semi")
    return (words.join(usage, ["language", "phrase"], "left").join(texts, "line_id", "left")
            .select("language", "word", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"), "line_id", "text"))


# Reference SQL (DuckDB): every word held against every line.
EXAMPLE_SENTENCES_SQL = r"""
WITH w AS (SELECT DISTINCT CASE WHEN german IS NOT NULL THEN 'de' ELSE 'en' END AS language, coalesce(german, english) AS word
           FROM word_store WHERE coalesce(german, english) IS NOT NULL),
p AS (SELECT *, regexp_extract_all(replace(lower(word), 'ß', 'ss'), '\p{L}+') AS t FROM w),
l AS (SELECT lower(trim(language)) AS language, line_id, text,
             regexp_extract_all(replace(lower(text), 'ß', 'ss'), '\p{L}+') AS t FROM corpus_lines),
s AS (SELECT *, ' ' || array_to_string(t, ' ') || ' ' AS line FROM l)
SELECT p.language, p.word, count(s.line_id) AS n_lines, arg_min(s.line_id, (len(s.t), s.line_id)) AS line_id,
       arg_min(s.text, (len(s.t), s.line_id)) AS text
FROM p LEFT JOIN s ON s.language = p.language AND len(p.t) > 0 AND contains(s.line, ' ' || array_to_string(p.t, ' ') || ' ')
GROUP BY ALL
"""
