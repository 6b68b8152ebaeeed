"""The whole batch pipeline: discover, scrape, enrich, grade and publish.

Each stage writes its data first and then a new ledger version, so a failed run
leaves the ledger describing only data that exists. Stages read what the previous
stage wrote (zones and ledger versions), which also cuts the lineage between
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.operators import ledger as L
from lexiforge.operators import vocabulary as voc
from lexiforge.plans.model_jobs import grade, publish
from lexiforge.plans.page_jobs import discover, scrape
from lexiforge.schemas import (ERROR_AI_PROCESSING, ERROR_PROCESSING, ERROR_SCRAPING, FINISHED, LEDGER_COLUMNS,
                               WAITING_AI_PROCESSING, WAITING_PROCESSING, WAITING_SCRAPING)
from lexiforge.session import run_folder
from lexiforge.sources.tables import load
from lexiforge.sources.zones import write_version, write_zone


def run_pipeline(spark: SparkSession, ledger: DataFrame, languages: DataFrame, snapshots: DataFrame,
                 lexicon: DataFrame, model: DataFrame, out: str, run_date: str) -> DataFrame:
    """Run every stage once; returns the rows graded in this run."""
    ledger_root = f"{out}/ledger"
    discovered, report = discover(ledger, languages, snapshots)
    report.write.mode("overwrite").parquet(f"{out}/discovery_report")
    ledger = write_version(discovered, ledger_root)

    return process_jobs(spark, ledger, languages, snapshots, lexicon, model, f"{out}/words", out, run_date)


def process_jobs(spark: SparkSession, ledger: DataFrame, languages: DataFrame, snapshots: DataFrame, lexicon: DataFrame,
                 model: DataFrame, words: str, out: str, run_date: str) -> DataFrame:
    """Scrape, enrich, grade and publish every job of ``ledger`` that waits for scraping. The
    published words are the versioned table ``words``; zones and ledger versions go under ``out``."""
    ledger_root = f"{out}/ledger"
    rows, checked, scraped_ledger = scrape(ledger, languages, snapshots, run_date)
    staged = (rows.withColumn("staged_date", F.to_date(F.lit(run_date)))
              .withColumn("staged_at", F.to_timestamp(F.lit(run_date))))
    raw = write_zone(staged, f"{out}/raw-data", ["language", "category", "staged_date"])
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/rejects")
    waiting = ledger.where(F.col("status") == WAITING_SCRAPING).select("job_id")
    ledger = write_version(scraped_ledger, ledger_root)
    # The jobs of this run go on together, also those whose lists hold no words.
    passed = ledger.where(F.col("status") == WAITING_PROCESSING).join(waiting, "job_id", "left_semi")

    enriched = write_zone(voc.enrich(raw, lexicon), f"{out}/pre-processed", ["language"])
    ledger = write_version(L.set_status_for_jobs(ledger, passed, WAITING_PROCESSING, WAITING_AI_PROCESSING), ledger_root)

    graded = write_zone(grade(enriched, model), f"{out}/post-processed", ["language"])
    publish(spark, graded, words, passed)
    write_version(L.set_status_for_jobs(ledger, passed, WAITING_AI_PROCESSING, FINISHED), ledger_root)
    return graded


def vocabulary_end_to_end(spark: SparkSession, tables_dir: str, run_date: str = "2026-06-01",
                          out_dir: str | None = None) -> DataFrame:
    """From fetched pages to published, labelled words in one batch, with every
    ledger transition written as a version."""
    out = out_dir or run_folder(spark, "vocabulary_end_to_end")
    ledger = load(spark, tables_dir, "crawl_jobs").select(*LEDGER_COLUMNS)
    languages = F.broadcast(load(spark, tables_dir, "lang_config"))
    return run_pipeline(spark, ledger, languages, load(spark, tables_dir, "page_snapshots"),
                        load(spark, tables_dir, "lexicon"), load(spark, tables_dir, "difficulty_model"),
                        out, run_date)


STAGES = ["discover", "scrape", "enrich", "grade"]
STATES = [WAITING_SCRAPING, WAITING_PROCESSING, WAITING_AI_PROCESSING, FINISHED, ERROR_SCRAPING, ERROR_PROCESSING,
          ERROR_AI_PROCESSING]


def vocabulary_end_to_end_report(spark: SparkSession, tables_dir: str, run_date: str = "2026-06-01") -> DataFrame:
    """How many jobs are in each state before and after every stage of a whole run.

    Each stage writes one ledger version, so the report compares each version with the
    one before it."""
    out = run_folder(spark, "vocabulary_end_to_end_report")
    vocabulary_end_to_end(spark, tables_dir, run_date, out)
    start = load(spark, tables_dir, "crawl_jobs").select("status", F.lit(0).alias("version"))
    counts = start
    for version in range(1, len(STAGES) + 1):
        counts = counts.unionByName(spark.read.parquet(f"{out}/ledger/version={version}").select("status", F.lit(version).alias("version")))
    counts = counts.groupBy("version", "status").agg(F.count(F.lit(1)).alias("n"))
    known = spark.createDataFrame([(s,) for s in STATES], "status string")
    stages = spark.createDataFrame([*enumerate(STAGES, 1)], "version int, stage string")
    rows = (known.union(start.select("status")).distinct()
            .select("status", F.explode(F.sequence(F.lit(1), F.lit(len(STAGES)))).alias("version")).join(F.broadcast(stages), "version"))
    after = counts.withColumnRenamed("n", "n_after")
    before = counts.select((F.col("version") + 1).alias("version"), "status", F.col("n").alias("n_before"))
    return (rows.join(before, ["version", "status"], "left").join(after, ["version", "status"], "left")
            .select("stage", "status", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_before", "n_after")]))
