from __future__ import annotations

import hashlib
import random

import pytest

from tessera.llm import fingerprints


def words(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(count))


def alike(spark, a, b):
    docs = spark.createDataFrame([(a, b, "kept", "too")], "a string, b string, words string, least string")
    both = fingerprints.with_fingerprint(fingerprints.with_fingerprint(docs, "a", "x"), "b", "y")
    row = both.select("words", "least", fingerprints.likeness("x", "y").alias("likeness")).first()
    assert (row.words, row.least) == ("kept", "too")
    return row.likeness


@pytest.mark.parametrize("filler", ["na", "|", "0", "x", "the"])
def test_repeated_filler_counts_by_its_share(spark, filler):
    # A third of all k-mers are the same filler, at the same numbers, in both texts.
    fill = " " + " ".join([filler] * 100)
    assert alike(spark, words(1, 200) + fill, words(2, 200) + fill) < 0.35


def test_edits_and_order_lower_the_likeness(spark):
    text = words(3, 400)
    parts = text.split()
    assert alike(spark, text, text) == 1
    assert alike(spark, text, " ".join([*parts[:200], "new", *parts[200:]])) > 0.8
    assert 0.1 < alike(spark, text, " ".join(parts[200:] + parts[:200])) < 0.9
    assert alike(spark, text, words(4, 400)) == 0
    assert alike(spark, None, "") == 1 and alike(spark, "a", "b") == 0
    assert alike(spark, "na " * 50_000, "na " * 50_000) == 1


def test_table_of_edited_and_next_texts(spark, tmp_path):
    texts = {1: "é" * 5, 2: None, 5: "two words", 9: words(5, 300)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in fingerprints.run_fingerprints(spark, str(tmp_path)).collect()}
    ids = sorted(texts)
    for doc_id, following in zip(ids, ids[1:] + ids[:1], strict=True):
        own, other = texts[doc_id] or "", texts[following] or ""
        edited = own[: len(own) - len(own) // 2] + other[: len(own) // 2]
        assert got[doc_id].n_chars == len(own)
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[doc_id].fingerprint == got[doc_id].edited_fingerprint) == (edited == own)
