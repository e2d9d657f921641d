"""Personal data in long lists, and token counts of texts with the tokenizer's own space sign."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
import sentencepiece

from tessera.llm import personal_data, token_counts
from tessera.llm.boosting import quantile_cuts
from tessera.llm.personal_data import Covered, Span


def test_covered_stretches_meet_what_overlaps():
    rng = random.Random(3)
    for _ in range(300):
        spans = [Span("x", a, a + rng.randint(1, 6)) for a in rng.choices(range(60), k=rng.randint(0, 12))]
        asked = Span("y", a := rng.randrange(60), a + rng.randint(1, 6))
        assert Covered(spans).meets(asked) == any(asked.start < s.end and s.start < asked.end for s in spans)


def test_long_address_lists_take_time_in_proportion(spark):
    # Addresses made up for the test.
    docs = spark.createDataFrame([(k, f"write to user{k}@mail.example or call +44 20 7946 {k:04}") for k in range(300)], "doc_id long, text string")
    judge = personal_data.train_judge(docs)
    times = []
    for n in (2_000, 16_000):
        text = "\n".join(f"user{k}@mail.example, user{k} (at) mail.example" for k in range(n))
        began = time.perf_counter()
        judge.accept(text, personal_data.certain_spans(text))
        times.append(time.perf_counter() - began)
    assert times[1] < 24 * times[0]


def test_redaction_keeps_columns_with_any_name(spark):
    docs = spark.createDataFrame([(1, "ask bob@mail.example", "a", "b", "c"), (2, None, "a", "b", "c")], "doc_id long, text string, _redacted string, _null string, missing string")
    got = {r.doc_id: tuple(r) for r in personal_data.redact(docs).collect()}
    assert got == {1: (1, "ask [EMAIL]", "a", "b", "c"), 2: (2, None, "a", "b", "c")}


def test_token_counts_with_the_sign_for_a_space(spark):
    rng = random.Random(9)
    texts = ["▁ 0", "▁", " ▁"] + ["".join(rng.choices("▁▁  \n\tab0é", k=rng.randint(1, 9))) for _ in range(1500)]
    path = token_counts.default_model()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = token_counts.token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    wrong = [texts[r.doc_id] for r in got.collect() if r.n_tokens != len(model.encode(texts[r.doc_id]))]
    assert wrong == []


def test_every_document_teaches_the_judge(spark):
    # Made-up addresses: only the last of many documents show what an address looks like.
    plain = spark.range(60_000).selectExpr("id AS doc_id", "concat('meet at ten ', id % 7, '@noon today') AS text")
    taught = spark.range(60_000, 60_040).selectExpr("id AS doc_id", "concat('mail user', id, '@host', id % 9, '.example.org today') AS text")
    rows = personal_data._examples(plain.unionAll(taught), 200).groupBy().sum("weight", "right").first()
    # An address counts as it is and spelled out.
    assert [n / personal_data.WHOLE for n in rows] == [60_080, 80]
    text = "mail user7 (at) host3.example.org today"
    judge = personal_data.train_judge(plain.unionAll(taught))
    assert [text[s.start : s.end] for s in judge.accept(text, [])] == ["user7 (at) host3.example.org"]


def test_a_long_list_counts_whole_but_weighs_no_more_than_its_share(spark):
    # Addresses made up for the test; those past the 200th have a longer name.
    text = " ".join([f"u{k}@a.example" for k in range(300)] + [f"longername{k}@a.example" for k in range(100)])
    rows = personal_data._examples(spark.createDataFrame([(1, text)], "doc_id long, text string"), 200).collect()
    assert sum(r.weight for r in rows) == 400 * personal_data.WHOLE
    assert sum(r.weight for r in rows if r.row[1] > 20) == 100 * personal_data.WHOLE


def test_cuts_of_weighted_values_are_those_of_all_values():
    values = np.sort(np.random.default_rng(4).integers(0, 90, 1000)).astype(float)
    want = np.unique(np.quantile(values, np.linspace(0, 1, 33)[:-1]))
    assert quantile_cuts(*np.unique(values, return_counts=True)) == pytest.approx(want)
