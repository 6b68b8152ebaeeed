"""Jobs over the published words against reference SQL."""

import pytest

from lexiforge.plans import word_jobs
from tests.compare import assert_same

CASES = {
    "example_sentences": (word_jobs.example_sentences, word_jobs.EXAMPLE_SENTENCES_SQL),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    assert_same(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)
