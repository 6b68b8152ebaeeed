"""The draw towards a target against the same rule in plain Python."""

import hashlib
import math
import random
import re
import zlib

import pytest
from helpers import documents, folder_with, prose

from lexiforge.llm import importance_resampling as resampling


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def runs(text, longest):
    w = words(text)
    return [" ".join(w[i:i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]


def plain(docs, target, longest=1):
    def counts(texts):
        out = [0] * 10000
        for t in texts:
            for f in runs(t, longest):
                out[zlib.crc32(f.encode()) % 10000] += 1
        return out

    s, t = counts(x for _, x in docs), counts(target)
    total_s, total_t = sum(s), sum(t)
    gains = [math.floor(1000 * math.log((b + 1) * (total_s + 10000) / ((a + 1) * (total_t + 10000)))) for a, b in zip(s, t)]
    rows = []
    for i, text in docs:
        found = runs(text, longest)
        weight = sum(gains[zlib.crc32(f.encode()) % 10000] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    fit = [r for r, (_, text) in zip(rows, docs) if len(words(text)) >= 20]
    drawn = sorted(fit, key=lambda r: (-r[3], r[0]))[:len(fit) // 10]
    return {(*r, drawn.index(r) + 1 if r in drawn else None) for r in rows}


@pytest.mark.parametrize("longest", [1, 3])
def test_matches_the_rule_in_plain_python(spark, longest):
    rng = random.Random(5)
    docs = [(i, prose(i % 90, rng.randint(1, 60))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "...!"), (403, "ÄPFEL Äpfel-ÄPFEL " * 10), (404, "One TWO_three four " * 300)]
    target = [prose(i, 50) for i in range(5)] + [None]
    out = resampling.resample(documents(spark, docs), spark.createDataFrame([(t,) for t in target], "text string"), longest_run=longest)
    assert {tuple(r) for r in out.collect()} == plain(docs, target, longest)


def test_selection_finds_every_place_among_ties(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIVOTS", 2)
    keys = [(5, 1)] * 7 + [(5, 2), (5, 3), (9, 4), (-1, 0)] + [(3, i) for i in range(20)]
    rows = spark.createDataFrame(keys, "score long, doc_id long").coalesce(1).cache()
    in_order = sorted(keys, key=lambda x: (-x[0], x[1]))
    assert [resampling.kth_key(rows, k) for k in (1, 2, 8, 9, 10, 20, 31)] == [in_order[k - 1] for k in (1, 2, 8, 9, 10, 20, 31)]


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = prose(1, 30)
    docs = documents(spark, [(1, text)] * 20 + [(None, text)])
    out = resampling.resample(docs, docs.select("text")).collect()
    assert len(out) == 21 and sorted(r.rank for r in out if r.rank) == [1, 2]
    folder = folder_with(documents=documents(spark, []), benchmark=spark.createDataFrame([], "item_id long, text string"))
    assert resampling.resample_towards_benchmark(spark, folder).count() == 0
