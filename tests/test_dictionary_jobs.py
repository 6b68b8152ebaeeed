"""The dictionary, the German-English list and the history of lists, against plain Python and reference SQL."""

from collections import defaultdict

import pytest

from lexiforge.functions.spelling import clean_spelling, dictionary_key
from lexiforge.plans import dictionary_jobs
from lexiforge.plans.page_jobs import extract_word_pairs
from lexiforge.sources.tables import load
from tests.compare import assert_same


def test_dictionary_order():
    words = ["Zug", "der Apfelbaum", "Äpfel", "die", "Apfel", "Straße", "Strasse", "sich  Ärgern", "Das Ei"]
    cleaned = [clean_spelling(w) for w in words]
    assert sorted(cleaned, key=lambda w: (dictionary_key("de", w), w)) == [
        "Apfel", "Äpfel", "der Apfelbaum", "sich Ärgern", "die", "Das Ei", "Strasse", "Straße", "Zug"]
    assert dictionary_key("en", "To be") == "be" and clean_spelling("  ") is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dictionary_has_every_word_once(spark, data_root, folder):
    entries = defaultdict(lambda: (set(), set()))
    for r in load(spark, f"{data_root}/{folder}", "word_store").collect():
        language, word = ("de", r.german) if r.german is not None else ("en", r.english)
        if clean_spelling(word) and clean_spelling(r.french):
            translations, categories = entries[language, clean_spelling(word)]
            translations.add(clean_spelling(r.french))
            categories.add(r.category)
    want = []
    for language in ("de", "en"):
        words = sorted((w for known, w in entries if known == language), key=lambda w: (dictionary_key(language, w), w))
        want += [(language, n, w, *map(sorted, entries[language, w])) for n, w in enumerate(words, 1)]
    assert sorted(map(tuple, dictionary_jobs.compile_dictionary(spark, f"{data_root}/{folder}").collect())) == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_word_pairs_match_reference_sql(spark, data_root, folder):
    assert_same(dictionary_jobs.german_english_pairs(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", dictionary_jobs.GERMAN_ENGLISH_PAIRS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_replays_every_fetch(spark, data_root, folder):
    held, fetches = defaultdict(set), defaultdict(set)
    for r in extract_word_pairs(spark, f"{data_root}/{folder}").collect():
        held[r.snapshot_id].add((r.translation, r.word))
    for r in load(spark, f"{data_root}/{folder}", "page_snapshots").where("http_status = 200").collect():
        fetches[r.url].add((r.fetched_at, r.snapshot_id))
    want = set()
    for url, found in fetches.items():
        running = {}
        for at, snapshot in sorted(found):
            for pair in [p for p in running if p not in held[snapshot]]:
                first, since, n = running.pop(pair)
                want.add((url, *pair, first, since, at, n))
            for pair in held[snapshot]:
                first, since, n = running.get(pair, (snapshot, at, 0))
                running[pair] = first, since, n + 1
        want |= {(url, *pair, first, since, None, n) for pair, (first, since, n) in running.items()}
    rows = dictionary_jobs.list_word_history(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == len(want) and set(map(tuple, rows)) == want
