"""Enrichment against a direct Python computation over the smallest tables."""

from difflib import SequenceMatcher
from math import floor, log10

import pandas as pd
import pytest
import regex

from lexiforge.plans import vocabulary_jobs

KEY = ["language", "scrap_url", "file_name", "staged_date", "translation", "word", "category"]


def brute_frequency(word, language, lexicon):
    toks = regex.findall(r"\p{L}+", word.lower().replace("ß", "ss"))
    freqs = [lexicon.get((language, t)) for t in toks]
    if not toks or any(f is None for f in freqs):
        return 0.0
    x = 1.0 / sum(1.0 / f for f in freqs)
    return round(x, 2 - floor(log10(x)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_enrich_matches_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    raw = pd.read_parquet(f"{tables}/raw_vocab.parquet")
    lex = pd.read_parquet(f"{tables}/lexicon.parquet")
    lexicon = {(r.language, r.token): r.frequency for r in lex.itertuples()}
    ok = raw[raw.word.notna() & raw.translation.notna() & raw.category.notna()
             & (raw.word != "") & (raw.translation != "") & (raw.category != "")]
    expected = ok.groupby(KEY, dropna=False).pos.min().reset_index()
    got = vocabulary_jobs.enrich_vocabulary(spark, tables).toPandas()
    assert len(got) == len(expected)
    got = got.set_index(KEY).sort_index()
    expected = expected.set_index(KEY).sort_index()
    assert (got.pos.values == expected.pos.values).all()
    for (language, _, _, _, translation, word, _), row in got.iterrows():
        assert row.number_char == len(word)
        m = sum(b.size for b in SequenceMatcher(None, word, translation).get_matching_blocks())
        assert row.similarity_score == pytest.approx(1 - 2 * m / (len(word) + len(translation)), abs=1e-12)
        assert row.frequency == pytest.approx(brute_frequency(word, language, lexicon), rel=1e-9)
