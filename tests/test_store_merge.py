"""Merged words, drift, requested lists, frequent tokens and dictionary order, against plain Python."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexiforge.plans import ledger_jobs, lexicon_jobs, model_jobs, recovery_jobs
from lexiforge.schemas import WAITING_SCRAPING
from lexiforge.sources.zones import read_latest

KEY = ["german", "english", "french", "category"]


def test_drift_follows_from_both_models(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = model_jobs.difficulty_drift(spark, folder).collect()
    words = model_jobs.grade_vocabulary(spark, folder).collect()
    assert {(r.language, r.category): r.n_words for r in rows} == Counter((w.language, w.category) for w in words)
    scale = {r.language: r for r in model_jobs.standardise_features(spark, folder).collect()}
    centres = {r.language: [r.fresh_centres[i:i + 2] for i in (0, 2, 4)] for r in rows}
    changed = Counter()
    for w in words:
        s = scale[w.language]
        z = (w.similarity_score - s.mean_similarity) / s.std_similarity, (w.number_char - s.mean_length) / s.std_length
        nearest = min(range(3), key=lambda i: sum((a - b) ** 2 for a, b in zip(z, centres[w.language][i])))
        changed[w.language, w.category] += ["EASY", "MEDIUM", "HARD"][nearest] != w.difficulty
    assert {(r.language, r.category): r.n_changed for r in rows} == {k: changed[k] for k in {(r.language, r.category) for r in rows}}


def test_requested_lists_are_published_whatever_their_state(spark, data_root, tmp_path):
    folder, out = f"{data_root}/sf0.001", str(tmp_path)
    words = recovery_jobs.publish_requested_lists(spark, folder, out_dir=out)
    listed = {(r.language, r.scrap_url) for r in ledger_jobs.parse_url_list_files(spark, folder).where("NOT corrupt").collect()}
    checked = {(r.language, r.scrap_url): r.reason for r in spark.read.parquet(f"{out}/checked").collect()}
    assert checked.keys() == listed
    published = {(r.language, r.scrap_url) for r in words.select("language", "scrap_url").distinct().collect()}
    assert published and all(checked[k] is None for k in published)
    assert words.count() == words.select("language", "scrap_url", "translation", "word").distinct().count()
    states = {}
    for r in read_latest(spark, f"{out}/ledger").collect():
        states.setdefault((r.language, r.scrap_url), set()).add(r.status)
    assert all(states[k] == {"ERROR WHILE SCRAPING" if reason else "FINISHED"} for k, reason in checked.items())
    assert any(WAITING_SCRAPING in s for k, s in states.items() if k not in checked)


def test_frequent_tokens_within_their_error(spark, data_root):
    folder = f"{data_root}/sf0.001"
    exact = {}
    for r in lexicon_jobs.token_counts(spark.read.parquet(f"{folder}/corpus_lines.parquet")).collect():
        exact.setdefault(r.language, {})[r.token] = r.n
    rows = lexicon_jobs.approx_top_tokens(spark, folder, k=10).collect()
    for language, counts in exact.items():
        own = sorted((r for r in rows if r.language == language), key=lambda r: r["rank"])
        kth = sorted(counts.values(), reverse=True)[:10][-1]
        assert [r["rank"] for r in own] == list(range(1, min(10, len(counts)) + 1))
        assert [r.n for r in own] == sorted((r.n for r in own), reverse=True)
        assert all(abs(r.n - counts[r.token]) <= 0.01 * counts[r.token] and counts[r.token] >= 0.98 * kth for r in own)
        assert {t for t, n in counts.items() if n > 1.02 * kth} <= {r.token for r in own}
