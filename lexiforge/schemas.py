"""Table names, column lists, job states and labels used across the engine."""

from __future__ import annotations

from pyspark.sql import types as T

# Job states of the ledger, in pipeline order, then the error states.
WAITING_SCRAPING = "WAITING FOR SCRAPING"
WAITING_PROCESSING = "WAITING FOR PROCESSING"
WAITING_AI_PROCESSING = "WAITING FOR AI PROCESSING"
FINISHED = "FINISHED"
ERROR_SCRAPING = "ERROR WHILE SCRAPING"
ERROR_PROCESSING = "ERROR WHILE PROCESSING"
ERROR_AI_PROCESSING = "ERROR WHILE AI PROCESSING"

# Difficulty labels, from the cluster with the largest centre sum to the smallest.
EASY = "EASY"
MEDIUM = "MEDIUM"
HARD = "HARD"

# Reject reasons of the scrape validation, in the order the checks run.
LANGUAGE_NOT_FOUND = "language_not_found"
URL_NOT_VALID = "url_not_valid"
CATEGORY_NOT_FOUND = "category_not_found"
PAGE_NOT_FOUND = "page_not_found"
# Reject reason of the later stages, besides the unknown language.
FILE_NOT_FOUND = "file_not_found"

DEFAULT_HOST = "vocab-lists.example.com"
DEFAULT_PREFIX = "vocab"

LEDGER_COLUMNS = ["job_id", "language", "scrap_url", "status", "file_name", "created_date"]

# The key that identifies one staged row after cleaning.
STAGED_KEY = ["language", "scrap_url", "file_name", "staged_date", "translation", "word", "category"]

LEDGER_SCHEMA = T.StructType([
    T.StructField("job_id", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("scrap_url", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("created_date", T.StringType()),
])

RAW_SCHEMA = T.StructType([
    T.StructField("language", T.StringType()),
    T.StructField("scrap_url", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("staged_date", T.DateType()),
    T.StructField("staged_at", T.TimestampType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("translation", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("category", T.StringType()),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

CORPUS_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
])

MODEL_COLUMNS = ["language", "cluster", "z_similarity", "z_length",
                 "mean_similarity", "std_similarity", "mean_length", "std_length"]
