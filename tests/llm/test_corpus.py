"""Duplicates, leaks, secrets, mixing and archives, and the pipeline that joins them."""

import base64
import hashlib
import math
import random
import tempfile

import numpy as np
import pytest
from helpers import documents, folder_with, prose
from pyspark.sql import functions as F

import corpus_pipeline
from lexiforge.llm import decontamination, near_duplicates, secret_scan, source_mixing, warc
from lexiforge.llm.common import word_count


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited(text, edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_groups_match_all_pairs(spark):
    rows = [(i, prose(i, 100)) for i in range(60)]
    rows += [(100 + i, edited(prose(3, 150), i % 6, i)) for i in range(80)]  # copies at all distances
    rows += [(300, None), (301, ""), (302, "one two"), (303, "One TWO"), (304, "one"), (305, prose(1, 100).upper()), (306, prose(1, 3000)), (307, prose(1, 3000) + " end")]
    sets, group = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for _ in range(10):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    out = near_duplicates.find_near_duplicates(spark, folder_with(documents=documents(spark, rows))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_links_between_copies_that_are_far_from_their_leader(spark):
    # Copies of one text, most just under the limit; some are closer to each other than to the text.
    rows = [(i, edited(edited(prose(3, 200), i % 7, i % 40), i % 3, 1000 + i)) for i in range(240)]
    sets = {i: shingles(t) for i, t in rows}
    for percent in (80, 85):
        linked = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])}
        to_leader = {i: 0 if (0, i) in linked or i == 0 else i for i in sets}
        near = spark.createDataFrame([(0, i, group) for i, group in to_leader.items()], "leader long, id long, component long")
        docs = spark.createDataFrame(rows, "id long, text string")
        found = {(min(r), max(r)) for r in map(tuple, near_duplicates.remaining_pairs(near, docs, percent).collect())}
        open_pairs = {(a, b) for a in sets for b in sets if 0 < a < b and to_leader[a] != to_leader[b]}
        assert linked & open_pairs <= found <= open_pairs and linked & open_pairs and len(found) < len(open_pairs) / 4


def test_few_texts_are_shuffled_to_find_those_of_some_ids(spark):
    docs, ids = (spark.range(0, 30_000, step).withColumn("text", F.lit("a b")) for step in (1, 10))
    found = [r.id for r in near_duplicates.likely_rows(docs, ids.select("id")).select("id").collect()]
    assert set(found) >= set(range(0, 30_000, 10)) and len(found) == len(set(found)) < 6000
    assert near_duplicates.likely_rows(docs, ids.select("id").limit(0)).count() == 0


def test_cleaning_drops_copies_from_80_percent_on(spark):
    rows = [(i, edited(prose(i // 2, 200), 4 * (i % 2), i)) for i in range(60)]
    sets = [shingles(t) for _, t in rows]
    similarity = [len(a & b) / len(a | b) for a, b in zip(sets[::2], sets[1::2])]
    assert sum(0.8 <= x < 0.85 for x in similarity) >= 10
    kept = {r.doc_id for r in near_duplicates.keep_one_of_each_group(documents(spark, rows)).collect()}
    assert kept == {i for i, _ in rows if i % 2 == 0 or similarity[i // 2] < 0.8}


@pytest.mark.parametrize("percent", [80, 85])
def test_pairs_at_the_limit_share_a_band(percent):
    places, size, rng = near_duplicates.band_places(percent), near_duplicates.REGISTERS, np.random.default_rng(2)
    in_band = np.zeros((size, len(places)), np.float32)
    for i, place in enumerate(places):
        in_band[place, i] = 1
    missed = 0.0
    for n in range(size + 1):  # registers that differ
        chance = math.comb(size, n) * (1 - percent / 100) ** n * (percent / 100) ** (size - n)
        if chance > 1e-12:
            differ = (rng.random((1500, size)).argsort(axis=1).argsort(axis=1) < n).astype(np.float32)
            missed += chance * ((differ @ in_band).min(axis=1) > 0).mean()
    assert missed < 1e-6


def test_sketches_estimate_similarity():
    texts = [prose(1, 400), edited(prose(1, 400), 8, 1)]
    a, b = map(near_duplicates.shingle_set, texts)
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    found = near_duplicates.estimate(*[near_duplicates.registers(x)[None] for x in (a, b)], np.array([len(a)]), np.array([len(b)]))[0]
    assert abs(found - true) < 4 * (true * (1 - true) / near_duplicates.REGISTERS) ** 0.5


def test_leaks_are_found_and_near_misses_are_not(spark):
    item = prose(50, 60)
    words = item.split()
    changed = " ".join([*words[:30], "other", *words[31:]])
    docs = documents(spark, [(1, f"{prose(1, 70)} {item.upper()}\n{prose(2, 50)}"), (2, f"{prose(3, 9)} {changed} {prose(4, 9)}"), (3, f"{prose(5, 50)} {' '.join(words[:30])}"),
                             (4, prose(6, 200)), (5, None), (6, ""), (7, item), (7, item), (8, "a b c")])
    items = spark.createDataFrame([(1, item), (2, None), (3, "a b c"), (4, prose(99, 30)), (1, item)], "item_id long, text string")
    found = decontamination.find_benchmark_leaks(spark, folder_with(documents=docs, benchmark=items)).collect()
    assert {(r.doc_id, r.item_id, r.place) for r in found} == {(1, 1, 70), (2, 1, 9), (7, 1, 0)}
    assert {round(r.similarity, 3) for r in found if r.doc_id == 2} == {round(51 / 61, 3)}
    left = decontamination.drop_leaking_documents(docs, items)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [3, 4, 5, 6, 8]


def test_secrets_are_redacted_and_numbers_are_not(spark):
    # All credentials here are made up for the test.
    secret = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'{prose(i, 20)} token = "{secret(i)}" {prose(i + 1, 9)}') for i in range(60)]
    rows += [(100 + i, f"{prose(i, 20)} {10 ** 15 + i * 7919} {'verylongordinaryword' * 2} {prose(i, 9)}") for i in range(60)] + [(300, None), (301, "")]
    docs = documents(spark, rows)
    out = {r.doc_id: r for r in secret_scan.redact_documents(docs).collect()}
    assert out.keys() == {i for i, _ in rows}
    assert all(out[i].text == dict(rows)[i].replace(secret(i), secret_scan.REPLACEMENT) for i in range(60))
    assert all(out[i].text == text for i, text in rows if i >= 100)
    assert secret_scan.redact_documents(docs.limit(0)).count() == 0


def test_secrets_are_found_however_they_are_written(spark):
    # All credentials here are made up for the test.
    secret = lambda i: f"k{i % 10}R!{hashlib.sha1(str(i).encode()).hexdigest()[:6]}Zq"
    forms = ['password = "{}"', "api_key={}", "DB_PASSWORD: {}", "dbPassword = '{}'", "SECRET_KEY={}"]
    rows = [(i, f"{prose(i, 20)} {forms[i % 5].format(secret(i))} {prose(i + 1, 9)}") for i in range(100)]
    rows += [(200 + i, f"{prose(i, 20)} {'verylongordinaryword' * 2} token: word {prose(i, 9)}") for i in range(60)]
    late = hashlib.sha1(b"late").hexdigest()
    rows.append((300, f'{prose(1, 20)} {late} {prose(2, 20)} token = "{late}" end'))
    found = secret_scan.find_secrets(documents(spark, rows).selectExpr("doc_id AS key", "source AS path", "text")).collect()
    assert {(r.key, r.value) for r in found if r.is_secret} == {(i, secret(i)) for i in range(100)} | {(300, late)}
    assert ["token" in r.before for r in found if r.value == late] == [True]


def test_mix_meets_its_targets_and_repeats(spark):
    rows = [(i, prose(i, 5 + i % 40), "en", f"s{i % 4}" if i % 4 else None) for i in range(2000)] + [(9000, None, "en", "s1"), (9001, "", "en", "empty")]
    docs = documents(spark, rows)
    folder = folder_with(documents=docs)
    first, again = (sorted(map(tuple, source_mixing.mix_sources(spark, folder).drop("shards").collect()), key=str) for _ in range(2))
    assert first == again
    taken, target, size = {}, {}, {}
    for _, n, source_size, wanted, got, source in first:
        assert got in (0, n, 2 * n)
        taken[source], target[source], size[source] = taken.get(source, 0) + got, wanted, source_size
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6 * sum(size.values())
    assert all(abs(taken[s] - target[s]) <= 0.02 * size[s] for s in taken) and max(target[s] - 2 * size[s] for s in size) <= 1e-9
    mixed = source_mixing.mix_documents(docs)
    assert mixed.columns[:5] == docs.columns and mixed.groupBy("doc_id").count().agg({"count": "max"}).first()[0] == 2
    words = mixed.select(word_count(mixed["text"]).alias("n")).groupBy().sum("n").first()[0]
    assert abs(words - sum(target.values())) <= 0.02 * sum(size.values())


def test_split_quotas_add_up_and_stay_fair(spark):
    quotas = spark.createDataFrame([([2048, 1024, 100, 0, 7],)], "quotas array<bigint>")
    shards = np.array([r.quotas for r in source_mixing.split_quotas(quotas, 3, 1).collect()])
    assert shards.sum(axis=0).tolist() == [2048, 1024, 100, 0, 7] and np.ptp(shards.sum(axis=1)) <= 1 and shards.min() >= 0
    assert abs(shards[:, 0] - 256).max() < 60


def test_a_payload_is_cut_out_and_hashed_once(spark):
    text = spark.range(1).select(F.concat(F.lit("a: b\r\n\r\nc: d\r\n\r\nbody"), "id", F.lit("\r\n\r\n")).alias("value"))
    digest = text.select(warc.base32_sha1(warc.record_parts(F.col("value"))[1]).alias("d"))
    assert digest.first().d == base64.b32encode(hashlib.sha1(b"body0").digest()).decode()
    steps = digest._jdf.queryExecution().optimizedPlan().toString()
    assert steps.count("sha1(") == steps.count("instr(") == 1


def test_archives_survive_record_marks_in_payloads(spark):
    # Payloads with whole records inside, made up to mislead the reader.
    inner = "WARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [(5, "http://a/", "same"), (3, "http://b/\r\nX: 1", "same"), (7, None, "same"), (1, "u", None), (2, "u", ""), (10, "v", inner), (11, "v", "\r\n\r\nWARC/1.0\r\n"),
            (9, "u", f"x WARC/1.0\r\n y {inner}{inner}WARC/1.0\r\n tail é日\r\n\r\n"), *[(i, f"u{i}", f"é{i} " * i) for i in range(20, 150)]]
    folder = folder_with(pages=spark.createDataFrame(rows, "page_id long, url string, html string"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")  # so that blocks end inside records
    try:
        out = {r.page_id: r for r in warc.archive_round_trip(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(out) == len(rows)
    for page_id, _, html in rows:
        payload, original = (html or "").encode(), {5: 3, 7: 3, 2: 1}.get(page_id)
        assert tuple(out[page_id])[:5] == (page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if original else "response", original)


def test_archives_are_read_alike_however_they_are_split(spark, monkeypatch):
    # Records inside payloads, made up to mislead the reader; every scan splits the files at other places.
    inner = "WARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [(i, "u", f"{i} {inner} middle {i} {inner}{'x' * 50 * i} end") for i in range(60)]
    folder, sizes, scan = tempfile.mkdtemp(prefix="run-archives-") + "/a", iter([700, 2900, 11_000]), warc.scan

    def split_anew(*args):
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(next(sizes)))
        return scan(*args)

    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2), folder)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    monkeypatch.setattr(warc, "scan", split_anew)
    try:
        assert sorted(r.kept for r in warc.read_archives(spark, folder).collect()) == sorted(html for *_, html in rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_pipeline_keeps_clean_documents(spark):
    item = prose(500, 40)
    rows = [(i, prose(i, 90), "en", f"s{i % 3}") for i in range(300)]
    bad = [(900, prose(5, 90) + " end", "en", "s0"), (901, f"{prose(7000, 60)} {item}", "en", "s1"), (902, "too short", "en", "s2"), (903, None, "en", "s2")]
    folder = folder_with(documents=documents(spark, rows + bad), benchmark=spark.createDataFrame([(1, item)], "item_id long, text string"))
    docs, columns = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "key"], name
    assert sorted(r.doc_id for r in docs.select("doc_id").collect()) == list(range(300))
