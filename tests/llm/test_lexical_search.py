from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from conftest import as_bag, rows_of

from tessera.llm import lexical_search
from tessera.llm.lexical_search import NOTHING, Postings, best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, n string, terms string, item_id string, score string"


def terms_of(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, k=50):
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in having.items()}
    for item_id, text in items:
        scored, wanted = [], set(terms_of(text))
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if t in c)
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1):
            yield item_id, rank, doc_id, -score


def both(spark, docs, items, k=50):
    frame = spark.createDataFrame([(i, t, "x", "y", "z", "s") for i, t in docs], DOCS)
    got = best_documents(frame, spark.createDataFrame(items, "item_id long, text string"), k)
    return as_bag(rows_of(got)), as_bag(list(expected(docs, items, k)))


def test_odd_texts_ties_and_repeated_rows(spark):
    docs = [(1, "Red fox"), (2, None), (3, ""), (4, "red, FOX!"), (4, "red fox"), (None, "red"), (6, "É é red" * 9000), (7, "x\x00fox\x7fred"), (8, "99 red-balloons"), (9, "--")]
    items = [(1, "fox"), (2, None), (3, "RED fox red"), (4, "?!"), (5, "é 99"), (6, "missing")]
    for k in (1, 3, 50):
        got, want = both(spark, docs, items, k)
        assert got == want


def test_empty_tables_and_rows_of_one_item(spark):
    assert both(spark, [], [(1, "a")]) == ([], [])
    assert both(spark, [(1, "a")], []) == ([], [])
    frame = spark.createDataFrame([(1, "a b"), (2, "b")], "doc_id long, text string")
    got = best_documents(frame, spark.createDataFrame([(1, "a"), (1, "b"), (1, "b")], "item_id long, text string"))
    assert as_bag(rows_of(got)) == as_bag(list(expected([(1, "a b"), (2, "b")], [(1, "a b")])))


@pytest.mark.parametrize("seed", range(60))
def test_intervals_miss_no_document(seed, monkeypatch):
    monkeypatch.setattr(lexical_search, "INTERVALS_AT_ONCE", 1 + seed % 3)
    rng = np.random.default_rng(seed)
    size, n_terms, k = int(rng.integers(1, 900)), 12, int(rng.integers(1, 30))
    has = rng.random((size, n_terms)) < rng.random(n_terms)
    impact = np.where(has, rng.integers(1, 4 if seed % 2 else 1000, has.shape), 0)
    doc, term = np.nonzero(has)
    ids = np.sort(rng.choice(10_000, size, replace=False))
    wanted = np.sort(rng.choice(n_terms, 5, replace=False))
    best = Postings(ids, doc, term, impact[doc, term]).search(wanted, NOTHING, k)
    scores = impact[:, wanted].sum(axis=1)
    order = [i for i in np.lexsort((ids, -scores)) if scores[i] > 0][:k]
    assert best.ids.tolist() == ids[order].tolist()
    assert best.scores.tolist() == scores[order].tolist()


def test_whole_tables_in_several_passes(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.01"
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(*c).collect()] for t, c in (("documents", ("doc_id", "text")), ("benchmark", ("item_id", "text"))))
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 15)
    assert as_bag(rows_of(lexical_search.run_lexical_search(spark, folder))) == as_bag(list(expected(docs, items)))
