"""lexiforge: a PySpark engine for building bilingual vocabulary datasets.

The package turns fetched web pages into graded word lists:

* ``functions``  column expressions and small Arrow-batched helpers
  (URL parsing, tokenising, the word/translation distance, HTML extraction).
* ``operators``  DataFrame-to-DataFrame steps (cleaning, enrichment, ledger
  edits, difficulty model, browse and reporting queries).
* ``sources``    readers and writers for the staging zones, saved URL lists,
  page folders, JSON documents and SQL tables.
* ``plans``      the batch jobs that chain operators (discover, scrape,
  enrich, grade, end to end) and the ``(spark, tables_dir)`` job functions.
* ``streaming``  incremental versions of the jobs on Structured Streaming.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers run the
    Arrow-batched helpers without having the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
