"""Jobs over the staged vocabulary: cleaning, features, enrichment and word reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.operators import ledger as L
from lexiforge.operators import vocabulary as voc
from lexiforge.operators.ranking import top_k_per_group
from lexiforge.schemas import LEDGER_COLUMNS, WAITING_AI_PROCESSING, WAITING_PROCESSING
from lexiforge.session import run_folder
from lexiforge.sources.tables import load
from lexiforge.sources.zones import write_version, write_zone


def word_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters of every distinct staged word, as stored."""
    raw = load(spark, tables_dir, "raw_vocab")
    return voc.word_lengths(raw)


def translation_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of every distinct staged (word, translation)."""
    raw = load(spark, tables_dir, "raw_vocab")
    return voc.pair_distances(raw)


def word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage frequency of every distinct staged (language, word)."""
    raw = load(spark, tables_dir, "raw_vocab")
    lexicon = load(spark, tables_dir, "lexicon")
    return voc.word_frequencies(raw, lexicon)


def clean_raw_rows(spark: SparkSession, tables_dir: str, na_tokens: Sequence[str] = (),
                   out_dir: str | None = None) -> DataFrame:
    """Complete staged rows with exact repeats collapsed; incomplete rows are written
    to a quarantine folder naming their first missing column."""
    raw = load(spark, tables_dir, "raw_vocab")
    clean, quarantine = voc.clean_raw_rows(raw, na_tokens)
    out = out_dir or run_folder(spark, "clean_raw_rows")
    quarantine.write.mode("overwrite").partitionBy("language").parquet(f"{out}/quarantine")
    return clean


def enrich_vocabulary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned staged rows with number_char, frequency and similarity_score.

    They are written to the pre-processed zone first; then a new ledger version moves the
    jobs whose files were enriched on to grading."""
    raw = load(spark, tables_dir, "raw_vocab")
    lexicon = load(spark, tables_dir, "lexicon")
    out = out_dir or run_folder(spark, "enrich_vocabulary")
    written = write_zone(voc.enrich(raw, lexicon), f"{out}/pre-processed", ["language"])
    ledger = load(spark, tables_dir, "crawl_jobs").select(*LEDGER_COLUMNS)
    write_version(L.set_status_for_files(ledger, written, WAITING_PROCESSING, WAITING_AI_PROCESSING), f"{out}/ledger")
    return written


def top_frequent_words_per_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent known words of each staged category."""
    raw = load(spark, tables_dir, "raw_vocab")
    lexicon = load(spark, tables_dir, "lexicon")
    pairs = voc.staged_pairs(raw, ["language", "category", "word", "translation"])
    freq = voc.word_frequencies(pairs.select("language", "word").distinct(), lexicon)
    scored = (pairs.join(freq.select("language", "word", "frequency"), ["language", "word"])
              .where(F.col("frequency") > 0))
    ranked = top_k_per_group(scored, ["language", "category"],
                             [F.col("frequency").desc(), F.col("word"), F.col("translation")], k)
    return ranked.select("language", "category", "rank", "word", "translation", "frequency")


def closest_words_per_category(spark: SparkSession, tables_dir: str, language: str = "de",
                               k: int = 5) -> DataFrame:
    """The k pairs of each category that look most like their translation."""
    raw = load(spark, tables_dir, "raw_vocab").where(F.col("language") == language)
    pairs = voc.staged_pairs(raw, ["category", "word", "translation"])
    dist = voc.pair_distances(pairs.select("word", "translation"))
    scored = pairs.join(dist.select("word", "translation", "similarity_score"), ["word", "translation"])
    ranked = top_k_per_group(scored, ["category"],
                             [F.col("similarity_score"), F.col("word"), F.col("translation")], k)
    return ranked.select("category", "rank", "word", "translation", "similarity_score")


def cognate_pairs(spark: SparkSession, tables_dir: str, threshold: float = 0.2) -> DataFrame:
    """Staged pairs nearly identical to their translation, with how many lists stage them."""
    raw = load(spark, tables_dir, "raw_vocab")
    triples = voc.staged_pairs(raw, ["language", "word", "translation", "scrap_url"])
    lists = triples.groupBy("language", "word", "translation").agg(
        F.count(F.lit(1)).alias("n_lists"))
    dist = voc.pair_distances(lists.select("word", "translation"))
    return (lists.join(dist.select("word", "translation", "similarity_score"), ["word", "translation"])
            .where(F.col("similarity_score") <= threshold)
            .select("language", "word", "translation", "similarity_score", "n_lists"))


def conflicting_translations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged words given two or more distinct translations."""
    raw = load(spark, tables_dir, "raw_vocab")
    triples = voc.staged_pairs(raw, ["language", "word", "translation"])
    grouped = triples.groupBy("language", "word").agg(
        F.array_sort(F.collect_list("translation")).alias("translations"))
    return (grouped.withColumn("n_translations", F.size("translations").cast("int"))
            .where(F.col("n_translations") >= 2)
            .select("language", "word", "n_translations", "translations"))


def pairs_in_many_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged pairs that appear under two or more categories."""
    raw = load(spark, tables_dir, "raw_vocab")
    rows = voc.staged_pairs(raw, ["language", "word", "translation", "category"])
    grouped = rows.groupBy("language", "word", "translation").agg(
        F.array_sort(F.collect_list("category")).alias("categories"))
    return (grouped.withColumn("n_categories", F.size("categories").cast("int"))
            .where(F.col("n_categories") >= 2)
            .select("language", "word", "translation", "n_categories", "categories"))


def lexicon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of staged words per language and category whose frequency is known."""
    raw = load(spark, tables_dir, "raw_vocab")
    lexicon = load(spark, tables_dir, "lexicon")
    words = voc.staged_pairs(raw, ["language", "category", "word"])
    freq = voc.word_frequencies(words.select("language", "word").distinct(), lexicon)
    known = freq.select("language", "word",
                        ((F.col("n_tokens") > 0) & (F.col("n_known") == F.col("n_tokens"))).alias("known"))
    return (words.join(known, ["language", "word"], "left")
            .groupBy("language", "category")
            .agg(F.count(F.lit(1)).alias("n_words"),
                 F.count(F.when(F.col("known"), F.lit(1))).alias("n_known"))
            .withColumn("coverage", F.col("n_known") / F.col("n_words")))


def unknown_tokens(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Tokens of staged words missing from the lexicon, ranked by how many words use them."""
    from lexiforge.functions.text import is_filled, tokens

    raw = load(spark, tables_dir, "raw_vocab")
    lexicon = load(spark, tables_dir, "lexicon")
    words = raw.where(is_filled("word")).select("language", "word").distinct()
    word_tokens = words.select("language", "word", F.explode(tokens("word")).alias("token")).distinct()
    unknown = word_tokens.join(lexicon.select("language", "token"), ["language", "token"], "left_anti")
    counts = unknown.groupBy("language", "token").agg(F.count(F.lit(1)).alias("n_words"))
    ranked = top_k_per_group(counts, ["language"], [F.col("n_words").desc(), F.col("token")], k)
    return ranked.select("language", "rank", "token", "n_words")


# Reference SQL (DuckDB) for the deterministic vocabulary reports.
_FILLED = "word <> '' AND translation <> '' AND category <> ''"

WORD_LENGTH_SQL = """
SELECT DISTINCT language, word, length(word)::INT AS number_char FROM raw_vocab WHERE word IS NOT NULL
"""

WORD_FREQUENCY_SQL = """
WITH words AS (SELECT DISTINCT language, word FROM raw_vocab WHERE word IS NOT NULL),
toks AS (SELECT language, word, unnest(regexp_extract_all(replace(lower(word), 'ß', 'ss'), '\\p{L}+')) AS token
         FROM words),
agg AS (SELECT t.language, t.word, count(*) AS n_tokens, count(l.frequency) AS n_known,
               sum(1.0 / l.frequency) AS inv
        FROM toks t LEFT JOIN lexicon l ON l.language = t.language AND l.token = t.token
        GROUP BY t.language, t.word)
SELECT w.language, w.word, coalesce(a.n_tokens, 0)::INT AS n_tokens, coalesce(a.n_known, 0)::INT AS n_known,
       CASE WHEN coalesce(a.n_tokens, 0) = 0 OR a.n_known < a.n_tokens THEN 0.0
            ELSE round(1.0 / a.inv, 2 - floor(log10(1.0 / a.inv))::INT) END AS frequency
FROM words w LEFT JOIN agg a ON a.language = w.language AND a.word = w.word
"""

CLEAN_RAW_ROWS_SQL = f"""
SELECT language, scrap_url, file_name, staged_date, min(pos) AS pos, translation, word, category,
       count(*) AS n_rows
FROM raw_vocab WHERE {_FILLED}
GROUP BY language, scrap_url, file_name, staged_date, translation, word, category
"""

CONFLICTING_TRANSLATIONS_SQL = f"""
SELECT language, word, count(*)::INT AS n_translations, list_sort(list(translation)) AS translations
FROM (SELECT DISTINCT language, word, translation FROM raw_vocab WHERE {_FILLED})
GROUP BY language, word HAVING count(*) >= 2
"""

PAIRS_IN_MANY_CATEGORIES_SQL = f"""
SELECT language, word, translation, count(*)::INT AS n_categories, list_sort(list(category)) AS categories
FROM (SELECT DISTINCT language, word, translation, category FROM raw_vocab WHERE {_FILLED})
GROUP BY language, word, translation HAVING count(*) >= 2
"""

LEXICON_COVERAGE_SQL = f"""
WITH words AS (SELECT DISTINCT language, category, word FROM raw_vocab WHERE {_FILLED}),
dw AS (SELECT DISTINCT language, word FROM words),
toks AS (SELECT language, word, unnest(regexp_extract_all(replace(lower(word), 'ß', 'ss'), '\\p{{L}}+')) AS token
         FROM dw),
known AS (SELECT t.language, t.word FROM toks t LEFT JOIN lexicon l ON l.language = t.language AND l.token = t.token
          GROUP BY t.language, t.word HAVING count(*) = count(l.frequency))
SELECT w.language, w.category, count(*) AS n_words, count(k.word) AS n_known, count(k.word) / count(*) AS coverage
FROM words w LEFT JOIN known k ON k.language = w.language AND k.word = w.word
GROUP BY w.language, w.category
"""
