"""Jobs over the queued list URLs of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.functions import urls
from lexiforge.schemas import DEFAULT_HOST, DEFAULT_PREFIX
from lexiforge.sources.tables import load


def last_path_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last path segment of every queued URL: the part that names a list."""
    jobs = load(spark, tables_dir, "crawl_jobs")
    return jobs.select("job_id", "scrap_url", urls.last_path_segment("scrap_url").alias("segment"))


def category_slug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category slug of every queued URL, and whether it gives one."""
    jobs = load(spark, tables_dir, "crawl_jobs")
    category = urls.category_slug("scrap_url")
    return jobs.select("job_id", category.alias("category"),
                       urls.has_category(category).alias("has_category"))


def url_allow_list(spark: SparkSession, tables_dir: str, host: str = DEFAULT_HOST) -> DataFrame:
    """Which queued URLs belong to the allowed vocabulary site."""
    jobs = load(spark, tables_dir, "crawl_jobs")
    return jobs.select("job_id", "scrap_url", urls.allowed_url("scrap_url", host).alias("accepted"))


def staged_file_name(spark: SparkSession, tables_dir: str, run_date: str = "2026-06-01",
                     prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Staged file name of each queued list on a run date, with how many rows share it.

    Names omit the language, so lists of two languages can collide; the count is an
    aggregate joined back (not a window), so a name shared by many rows is split by
    the partial aggregation and AQE's skew handling rather than landing in one task.
    """
    jobs = load(spark, tables_dir, "crawl_jobs")
    named = (jobs.select("job_id", urls.category_slug("scrap_url").alias("category"))
             .where(urls.has_category("category"))
             .select("job_id", urls.staged_file_name("category", run_date, prefix).alias("file_name")))
    counts = named.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_sharing"))
    return named.join(counts, "file_name").select("job_id", "file_name", "n_sharing")


# Reference SQL (DuckDB) stating what the URL jobs return; tests compare against it.
_SEGMENT_SQL = ("regexp_extract(regexp_replace(regexp_extract(scrap_url, "
                "'^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?(?://[^/?#]*)?([^?#]*)', 1), ';[^/]*$', ''), '([^/]+)/*$', 1)")

LAST_PATH_SEGMENT_SQL = f"SELECT job_id, scrap_url, {_SEGMENT_SQL} AS segment FROM crawl_jobs"

CATEGORY_SLUG_SQL = f"""
SELECT job_id, category, coalesce(category <> '', false) AS has_category
FROM (SELECT job_id, replace(replace({_SEGMENT_SQL}, '-pdf', ''), '-', '_') AS category FROM crawl_jobs)
"""

URL_ALLOW_LIST_SQL = """
SELECT job_id, scrap_url,
       coalesce(starts_with(scrap_url, 'http://vocab-lists.example.com/')
                OR starts_with(scrap_url, 'https://vocab-lists.example.com/'), false) AS accepted
FROM crawl_jobs
"""

STAGED_FILE_NAME_SQL = f"""
WITH named AS (
  SELECT job_id, 'vocab_' || category || '_2026-06-01.csv' AS file_name
  FROM (SELECT job_id, replace(replace({_SEGMENT_SQL}, '-pdf', ''), '-', '_') AS category FROM crawl_jobs)
  WHERE category <> '')
SELECT job_id, file_name, count(*) OVER (PARTITION BY file_name) AS n_sharing FROM named
"""
