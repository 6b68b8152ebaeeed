"""Quality rules, token counts, the language model and language identification."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from helpers import documents, folder_with, prose
from pyspark.sql import functions as F

from lexiforge.llm import language_id, language_model, quality_rules, token_counts

ODD_TEXTS = [None, "", " \n\t ", "one", "x y z", "a b c d e f g h " * 3, "same line\n\nsame line\nsame line ", "#*$%&|<>" * 9, "long " * 30_000]


def plain_facts(text):
    """The counts by definition."""
    text = text or ""
    split = lambda t: [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", t) if w]
    words = split(text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if split(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


@pytest.mark.parametrize("text", ODD_TEXTS[:-1] + [prose(1, 90) + " " + prose(1, 40), "ab " * 50])
def test_text_facts_match_their_definition(text):
    assert quality_rules.text_facts(text)[:5] == plain_facts(text)


def test_quality_limits_follow_each_source(spark):
    clean = [(i, prose(i, 60), "en", "plain") for i in range(150)]
    tables = [(1000 + i, prose(i, 60).replace(" ", " | "), "en", "tables") for i in range(150)]
    odd = [(5000, prose(1, 60).replace(" ", " | "), "en", "plain"), (5001, None, None, None), (5002, prose(2, 60), None, None), (5003, prose(2, 60), None, None)]
    docs = documents(spark, clean + tables + odd)
    out = {r.doc_id: r for r in quality_rules.adaptive_quality_rules(spark, folder_with(documents=docs)).collect()}
    assert all(out[r[0]].kept for r in clean + tables), "what is usual for a source is no fault"
    assert not out[5000].kept and not out[5000].base_failed
    assert out[5001].base_failed and out[5002].kept and out[5003].kept
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in out.values())
    assert quality_rules.keep_good_documents(docs.limit(0)).count() == 0
    steps = kept._jdf.queryExecution().executedPlan().toString()
    assert steps.count("ArrowEvalPython") == 1  # each text is counted once


def test_every_prefix_has_the_count_of_the_library():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    count, library = token_counts.PrefixCounter(path), Tokenizer.from_file(path)
    rng = random.Random(5)
    parts = ["don't", "'re", "'r", "  ", "\n\n", " \n", "the", " The", "é", "日本", "🙂", " 12", "!!!", "<|endoftext|>", "<|end", " ", "\x1c", "a."]
    for _ in range(400):
        text = "".join(rng.choices(parts, k=rng.randint(1, 7)))
        found = np.cumsum(np.frombuffer(count.prefix_steps(text), np.int8), dtype=int).tolist()
        assert found == [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(1, len(text) + 1)], repr(text)


def test_token_budget_and_odd_texts(spark):
    out = {r.doc_id: r for r in token_counts.count_document_tokens(spark, folder_with(documents=documents(spark, [*enumerate(ODD_TEXTS)]))).collect()}
    assert (out[0].n_tokens, out[0].n_bytes, out[1].n_tokens) == (0, 0, 0)
    assert out[8].over_limit and out[8].budget_chars == 5 * 1024 - 1  # "long", then " long" again and again
    assert not out[3].over_limit and out[3].budget_chars == 3


def test_language_model_beats_word_counts_on_held_out_documents(spark):
    # Two made-up languages: what a text began with tells how it goes on.
    texts = [(i, prose(i, 80) if i % 2 else prose(i, 80).replace("a", "ö").replace("o", "ü")) for i in range(400)] + [(900, None), (901, ""), (902, "word " * 3000)]
    out = {r.doc_id: r for r in language_model.score_documents(documents(spark, texts)).collect()}
    tokens = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for i, t in texts if zlib.crc32(str(i).encode()) % 10 for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    for i, text in texts:
        want = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens(text))
        assert out[i].base_score == pytest.approx(want, rel=1e-9)
        assert (out[i].n_tokens, out[i].train_tokens, out[i].held_out) == (len(tokens(text)), total, zlib.crc32(str(i).encode()) % 10 == 0)
    held_out = [r for r in out.values() if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_language_model_learns_from_every_training_document(spark, monkeypatch):
    # The last documents in hash order have words of their own.
    monkeypatch.setattr(language_model, "SHARE_TOKENS", 40_000)
    order = [r.id for r in spark.range(3400).orderBy(F.xxhash64("id")).collect()]
    words, rng = [f"w{chr(97 + i)}" for i in range(20)], random.Random(1)
    texts = [(i, " ".join(rng.choices(words[:10] if n < 1700 else words[10:], k=40))) for n, i in enumerate(order)]
    out = [r for r in language_model.score_documents(documents(spark, texts)).collect() if r.held_out]
    for half in (set(order[:1700]), set(order[1700:])):
        assert sum(r.score - r.base_score for r in out if r.doc_id in half) > 0


def test_gradients_match_small_steps():
    model, rng = language_model.GatedModel(), np.random.default_rng(1)
    model.weights = {k: v.astype(np.float64) * 3 for k, v in model.weights.items()}
    symbols, starts = rng.integers(0, 256, (5, 3)), np.zeros((5, 3), bool)
    starts[0] = starts[3, 1] = True
    grad, _ = model.gradients(np.zeros((3, language_model.HIDDEN)), symbols, starts)

    def loss():
        h, total = np.zeros((3, language_model.HIDDEN)), 0.0
        for t in range(5):
            h = h * ~starts[t][:, None]
            total -= model.log_chances(h, symbols[t]).sum()
            h = model.step(h, symbols[t])[0]
        return total / symbols.size

    for name, at in (("state", (2, 5)), ("state", (1, 40)), ("inputs", (symbols[0, 0], 20)), ("classes", (3, 4)), ("member_bias", (symbols[1, 1] // 16, 2))):
        model.weights[name][at] += 1e-5
        up = loss()
        model.weights[name][at] -= 2e-5
        assert grad[name][at] == pytest.approx((up - loss()) / 2e-5, abs=1e-7)
        model.weights[name][at] += 1e-5


def test_every_labelled_language_can_be_told(spark):
    names = [f"x{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(90)]
    text = lambda i, n: " ".join(chr(0x4E00 + 50 * i + j % 50) * 3 for j in range(n))
    docs = documents(spark, [(i, text(i, 100 - i), lang, lang) for i, lang in enumerate(names)])
    languages, model = language_id.text_model(docs)
    assert languages == names
    best = [int(model[:, language_id.trigram_buckets(text(i, 5))].sum(axis=1).argmax()) for i in range(90)]
    assert best == [*range(90)]


def test_language_from_text_markup_and_host(spark):
    german = lambda i: prose(i, 40).replace("a", "ä").replace("o", "sch")
    docs = documents(spark, [(i, prose(i, 40), "en", "s1") for i in range(40)] + [(100 + i, german(i), "de", "s2") for i in range(40)] + [(300, None, None, None)])
    page = lambda lang, text: f"<html lang='{lang}'><style>p</style><p>{text}</p></html>"
    pages = [(i, f"http://a.org/{i}", page("en", german(500 + i))) for i in range(20)]  # declared wrongly
    pages += [(50, "http://b.org/de/1", page("", "")), (51, "http://a.org/x", None), (52, None, page("de-AT", "")), (53, None, None)]
    folder = folder_with(documents=docs, pages=spark.createDataFrame(pages, "page_id long, url string, html string"))
    rows = language_id.identify_languages(spark, folder).collect()
    by_doc, by_page = ({r[k]: r.language for r in rows if r[k] is not None} for k in ("doc_id", "page_id"))
    assert len(rows) == docs.count() + len(pages)
    assert all(by_doc[i] == ("en" if i < 100 else "de") for i in by_doc if i != 300)
    assert all(by_page[i] == "de" for i in (*range(20), 50, 51, 52)), "text, address, host and markup each decide"


def test_no_language_where_no_text_is_labelled(spark):
    pages = spark.createDataFrame([(1, "http://a.org/de/", "<html lang=de>text</html>")], "page_id long, url string, html string")
    folder = folder_with(documents=documents(spark, [(1, "some text", None), (2, None, None)]), pages=pages)
    assert [(r.language, r.probability) for r in language_id.identify_languages(spark, folder).collect()] == [(None, None)] * 3
