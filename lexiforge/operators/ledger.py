"""The job ledger as a table: find, update, delete, insert, advance and reseed.

Every operation is a function from one ledger DataFrame to the next. Filters are
conjunctions of exact equalities (a NULL value matches only NULL); updates are
``when(pred, new).otherwise(old)`` evaluated on the old row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiforge.functions import urls
from lexiforge.schemas import (CATEGORY_NOT_FOUND, ERROR_SCRAPING, LANGUAGE_NOT_FOUND, LEDGER_COLUMNS,
                               PAGE_NOT_FOUND, URL_NOT_VALID, WAITING_SCRAPING)


def match(filter_: Mapping[str, object]) -> Column:
    """Conjunction of null-safe equalities; an empty filter matches every row."""
    cond = F.lit(True)
    for column, value in filter_.items():
        cond = cond & F.col(column).eqNullSafe(F.lit(value))
    return cond


def find(ledger: DataFrame, filter_: Mapping[str, object], projection: Sequence[str]) -> DataFrame:
    return ledger.where(match(filter_)).select(*projection)


def update(ledger: DataFrame, filter_: Mapping[str, object], values: Mapping[str, object],
           first_only: bool = False) -> DataFrame:
    """Set ``values`` on matching rows (all, or the one with the smallest job_id).
    A column not in the ledger is added, NULL on other rows. Nothing is inserted."""
    pred = match(filter_)
    if first_only:
        # Only one scalar, the smallest matching id, comes back to the driver.
        first_id = ledger.where(pred).agg(F.min("job_id")).first()[0]
        pred = pred & (F.col("job_id") == F.lit(first_id)) if first_id is not None else F.lit(False)
    flag = "_matches"
    out = ledger.withColumn(flag, F.coalesce(pred, F.lit(False)))
    for column, value in values.items():
        old = F.col(column) if column in ledger.columns else F.lit(None)
        new = F.lit(value)
        if column in ledger.columns:
            new = new.cast(dict(ledger.dtypes)[column])
        out = out.withColumn(column, F.when(F.col(flag), new).otherwise(old))
    return out.drop(flag)


def delete(ledger: DataFrame, filter_: Mapping[str, object]) -> DataFrame:
    return ledger.where(~F.coalesce(match(filter_), F.lit(False)))


def with_new_ids(ledger: DataFrame, new_rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Give ``new_rows`` job ids above the ledger's largest id.

    The rows are range-sorted on ``order`` and numbered with
    ``monotonically_increasing_id`` (unique, deterministic for a given sorted
    input); only a single scalar, the current largest id, reaches the driver.
    """
    top = ledger.agg(F.max("job_id")).first()[0] or 0
    numbered = new_rows.orderBy(*order).withColumn("_n", F.monotonically_increasing_id())
    return numbered.withColumn("job_id", (F.lit(top + 1) + F.col("_n")).cast("long")).drop("_n")


def new_jobs(ledger: DataFrame, urls_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Ledger rows for (language, scrap_url) candidates, waiting for scraping."""
    rows = (urls_df.withColumn("status", F.lit(WAITING_SCRAPING))
            .withColumn("file_name", F.lit(None).cast("string"))
            .withColumn("created_date", F.lit(None).cast("string")))
    return with_new_ids(ledger, rows, order).select(*LEDGER_COLUMNS)


def insert_missing(ledger: DataFrame, candidates: DataFrame) -> DataFrame:
    """Append jobs for (language, scrap_url) candidates the ledger does not hold."""
    fresh = (candidates.select("language", "scrap_url").distinct()
             .join(ledger.select("language", "scrap_url"), ["language", "scrap_url"], "left_anti"))
    return ledger.select(*LEDGER_COLUMNS).unionByName(
        new_jobs(ledger, fresh, ["language", "scrap_url"]))


def reseed(ledger: DataFrame, links: DataFrame) -> DataFrame:
    """Replace the jobs of every language present in ``links`` (language, scrap_url,
    pos) by one new waiting job per link, repeats kept; other languages stay."""
    reseeded = links.select("language").distinct()
    kept = ledger.join(reseeded, "language", "left_anti").select(*LEDGER_COLUMNS)
    added = new_jobs(ledger, links.select("language", "scrap_url", "pos"), ["language", "pos"])
    return kept.unionByName(added)


def advance(ledger: DataFrame, outcomes: DataFrame, from_status: str, to_status: str) -> DataFrame:
    """Move ``from_status`` jobs with an outcome (language, scrap_url, file_name,
    staged_date) to ``to_status``, taking the outcome with the latest staged_date
    (ties: greatest file_name).

    Outcomes may repeat in every staged row. The first step folds them to one row a file by hashing,
    because the maximum of a structure is found by sorting."""
    files = outcomes.groupBy("language", "scrap_url", "file_name").agg(F.max("staged_date").alias("staged_date"))
    best = (files.groupBy("language", "scrap_url")
            .agg(F.max(F.struct("staged_date", "file_name")).alias("_best"))
            .select("language", "scrap_url",
                    F.col("_best.file_name").alias("_file_name"),
                    F.date_format(F.col("_best.staged_date"), "yyyy-MM-dd").alias("_created_date")))
    joined = ledger.join(best, ["language", "scrap_url"], "left")
    hit = (F.col("status") == F.lit(from_status)) & F.col("_file_name").isNotNull()
    return joined.select(
        "job_id", "language", "scrap_url",
        F.when(hit, F.lit(to_status)).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("_file_name")).otherwise(F.col("file_name")).alias("file_name"),
        F.when(hit, F.col("_created_date")).otherwise(F.col("created_date")).alias("created_date"))


def set_status_for_files(ledger: DataFrame, files: DataFrame, from_status: str, to_status: str) -> DataFrame:
    """Move ``from_status`` jobs whose file_name is in ``files`` to ``to_status``."""
    names = files.select("file_name").distinct().withColumn("_hit", F.lit(True))
    joined = ledger.join(names, "file_name", "left")
    hit = (F.col("status") == F.lit(from_status)) & F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select("job_id", "language", "scrap_url",
                         F.when(hit, F.lit(to_status)).otherwise(F.col("status")).alias("status"),
                         "file_name", "created_date")


def set_status_for_keys(ledger: DataFrame, keys: DataFrame, from_status: str, to_status: str) -> DataFrame:
    """Move ``from_status`` jobs whose (language, scrap_url) is in ``keys``."""
    marks = keys.select("language", "scrap_url").distinct().withColumn("_hit", F.lit(True))
    joined = ledger.join(marks, ["language", "scrap_url"], "left")
    hit = (F.col("status") == F.lit(from_status)) & F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select("job_id", "language", "scrap_url",
                         F.when(hit, F.lit(to_status)).otherwise(F.col("status")).alias("status"),
                         "file_name", "created_date")


def latest_ok_snapshots(snapshots: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Per url, the status-200 snapshot with the latest fetched_at (ties: highest
    snapshot_id); only for the urls of ``wanted``, if given. Snapshots are chosen by
    their times, and only the chosen ones' html moves."""
    ok = snapshots.where(F.col("http_status") == 200)
    if wanted is not None:
        ok = ok.join(wanted.select("url").distinct(), "url", "left_semi")
    best = (ok.groupBy("url").agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("_s"))
            .select("url", "_s.snapshot_id", "_s.fetched_at"))
    bodies = ok.select("url", "snapshot_id", "html").join(best, ["url", "snapshot_id"])
    return bodies.dropDuplicates(["url"]).select("url", "snapshot_id", "fetched_at", "html")


def set_status_for_jobs(ledger: DataFrame, jobs: DataFrame, from_status: str, to_status: str) -> DataFrame:
    """Move those ``from_status`` jobs whose job_id is in ``jobs``."""
    joined = ledger.join(jobs.select("job_id").distinct().withColumn("_hit", F.lit(True)), "job_id", "left")
    hit = (F.col("status") == from_status) & F.col("_hit").isNotNull()
    return joined.withColumn("status", F.when(hit, F.lit(to_status)).otherwise(F.col("status"))).select(*ledger.columns)


def set_states(ledger: DataFrame, states: DataFrame) -> DataFrame:
    """Give each job in ``states`` (job_id, status) its new state; the others keep theirs."""
    new = states.select("job_id", F.col("status").alias("_new"))
    return ledger.join(new, "job_id", "left").withColumn("status", F.coalesce("_new", "status")).select(*ledger.columns)


def validate(jobs: DataFrame, languages: DataFrame, snapshots: DataFrame, host: str) -> DataFrame:
    """Reject reason of each job (first failing check wins), NULL when it passes:
    unknown language, URL off the allowed site, empty category, no status-200 page."""
    known = languages.select("language").distinct().withColumn("_known", F.lit(True))
    pages = (snapshots.where(F.col("http_status") == 200).select(F.col("url").alias("scrap_url"))
             .distinct().withColumn("_page", F.lit(True)))
    checked = jobs.join(known, "language", "left").join(pages, "scrap_url", "left")
    category = urls.category_slug("scrap_url")
    reason = (F.when(F.col("_known").isNull(), F.lit(LANGUAGE_NOT_FOUND))
              .when(~urls.allowed_url("scrap_url", host), F.lit(URL_NOT_VALID))
              .when(~urls.has_category(category), F.lit(CATEGORY_NOT_FOUND))
              .when(F.col("_page").isNull(), F.lit(PAGE_NOT_FOUND)))
    return (checked.withColumn("reason", reason)
            .withColumn("error_status", F.when(F.col("reason").isNotNull(), F.lit(ERROR_SCRAPING)))
            .withColumn("category", category)
            .drop("_known", "_page"))
