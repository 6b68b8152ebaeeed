"""Jobs that move data through the file formats of the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.session import run_folder
from lexiforge.sources.csv_zone import read_raw_csv, write_raw_csv
from lexiforge.sources.files import pages_with_files, read_page_files
from lexiforge.sources.tables import load


def staged_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the staged rows to the raw CSV zone and read them back, losing nothing."""
    raw = load(spark, tables_dir, "raw_vocab")
    languages = F.broadcast(load(spark, tables_dir, "lang_config"))
    zone = f"{out_dir or run_folder(spark, 'staged_csv_roundtrip')}/raw-data"
    write_raw_csv(raw, languages, zone)
    return read_raw_csv(spark, languages, zone)


def load_page_files(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Saved page files of ``folder`` matched to every snapshot id of the snapshot
    table, with the snapshots whose file is missing flagged."""
    expected = load(spark, tables_dir, "page_snapshots")
    return pages_with_files(expected, read_page_files(spark, folder))
