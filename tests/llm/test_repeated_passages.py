"""Passages that documents repeat, against a search of all windows; the index against plain scans."""

import hashlib
import random

import numpy as np
import pytest
from helpers import documents, prose

from lexiforge.llm import repeated_passages
from lexiforge.llm.fm_index import FmIndex


def brute_force(rows, size=13):
    words = [(i, (t or "").split()) for i, t in rows]
    first = {}
    for i, w in words:
        for s in range(len(w) - size + 1) if i is not None else ():
            first[tuple(w[s:s + size])] = min(first.get(tuple(w[s:s + size]), i), i)
    out = []
    for i, w in words:
        gone = set()
        for s in range(len(w) - size + 1) if i is not None else ():
            if first[tuple(w[s:s + size])] < i:
                gone.update(range(s, s + size))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("common", [1000, 5])
def test_matches_a_search_of_all_windows(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    monkeypatch.setattr(repeated_passages, "SHARD", 50)
    rng = random.Random(1)
    passages = [prose(1000 + i, rng.choice([12, 13, 14, 30, 80])) for i in range(12)]
    rows = []
    for i in range(150):
        parts = [prose(i, rng.randint(0, 40)), rng.choice(passages), prose(2000 + i, rng.randint(0, 40)), rng.choice(passages)]
        rows.append((i, "\n".join(rng.sample(parts, 4))))
    rows += [(200 + i, "la " * n) for i, n in enumerate((12, 13, 14, 60, 500))]
    rows += [(300, None), (301, ""), (302, rows[0][1]), (302, rows[1][1]), (302, rows[1][1]), (None, rows[2][1]), (-5, rows[3][1]), (303, prose(7, 5000)), (304, prose(7, 5000))]
    out = repeated_passages.without_repeats(documents(spark, rows)).collect()
    assert sorted(map(tuple, out), key=repr) == brute_force(rows)


def test_digest_covers_the_words_left(spark, tmp_path):
    rows = [(1, prose(1, 20)), (2, f"Start {prose(1, 20)}\tEnd")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    out = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(spark, str(tmp_path)).collect()}
    assert out[2].n_removed == 20 and out[2].kept_sha256 == hashlib.sha256(b"Start End").hexdigest()
    assert out[1].kept_sha256 == hashlib.sha256(rows[0][1].encode()).hexdigest()


def test_no_documents(spark):
    assert repeated_passages.without_repeats(documents(spark, [])).count() == 0


def test_index_finds_the_longest_matches():
    """Texts that the index doesn't hold too, with symbols it has never seen."""
    rng = np.random.default_rng(4)
    text, depth = np.append(rng.integers(1, 5, 300), 0), 6
    index = FmIndex(text, depth)
    queries = rng.integers(1, 7, (40, 25))
    queries[:10, :8] = -1
    lengths, firsts = index.matches(queries)
    held = {n: {tuple(text[i:i + n]) for i in range(len(text) - n + 1)} for n in range(1, depth + 1)}
    for row, query in enumerate(queries):
        for i in range(25):
            longest = max([n for n in range(1, min(depth, 25 - i) + 1) if tuple(query[i:i + n]) in held[n]], default=0)
            assert lengths[row, i] == longest
            place = index.places[firsts[row, i]]
            assert list(text[place:place + longest]) == list(query[i:i + longest])
