"""Helpers shared by the corpus operators: table access, lineage cuts and word columns."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.session import run_folder, table_path

#: A word is a run of characters other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
#: Values that one memo of a Python worker holds before it starts afresh, unless it says otherwise.
MEMORY = 400_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def materialise(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work folder and read it back.

    This cuts the lineage, survives lost executors, and gives Spark the real size of the
    table, so later joins broadcast it only when it is small enough.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), "")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def ascii_lower_bytes(text: str) -> bytes:
    """``text`` in UTF-8, with A-Z in lower case. Its ``split()`` gives the words."""
    return text.encode("utf-8", "surrogatepass").lower()


class Memo(dict):
    """A dictionary that works out missing values and forgets all when it is full."""

    def __init__(self, make, size: int = MEMORY):
        super().__init__()
        self.make, self.size = make, size

    def __missing__(self, key):
        value = self.make(key)
        if len(self) >= self.size:
            self.clear()
        self[key] = value
        return value
