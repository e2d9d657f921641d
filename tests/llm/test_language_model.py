"""The language model against exact chances and plain counts."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tessera.llm import language_model
from tessera.session import checkpoint_dir, child_names

COLUMNS = "doc_id long, text string, word string, score string, left string"


@pytest.fixture(scope="module")
def documents(spark):
    """Build a documents table, with extra columns named like those of the model."""
    return lambda rows: spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], COLUMNS)


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "ko", "ri", "tu"]) for _ in range(rng.randint(1, 3))) for _ in range(words))


def test_language_model_prefers_what_it_has_seen(documents):
    # "red" is always followed by "fox" in training.
    texts = [(k, f"the red fox {prose(k, 12)} the red fox") for k in range(200)]
    new = [(1000, "the red fox"), (1001, "the fox red"), (1002, "qqq zzz"), (1003, None), (None, "red")]
    got = {r.doc_id: r for r in language_model.score_texts(documents(new), documents(texts)).collect()}
    assert got[1000].base_score == pytest.approx(got[1001].base_score)
    assert got[1000].score > got[1001].score + 1
    assert (got[1002].n_tokens, got[1002].n_known) == (3, 1) and got[1003].n_tokens == 1
    alone = language_model.score_texts(documents(new), documents([])).collect()
    assert all(r.train_tokens == 0 and r.n_known == 0 and np.isfinite(r.score) for r in alone)


def exact_tables(customers: int, opening: float, more: float, less: float) -> np.ndarray:
    """Chance of each number of tables: all ways to seat, one customer after the other."""
    ways = {1: 1.0}
    for seated in range(1, customers):
        longer = Counter()
        for tables, weight in ways.items():
            longer[tables] += weight * (seated - less * tables)
            longer[tables + 1] += weight * (opening + more * tables)
        most = max(longer.values())
        ways = {tables: weight / most for tables, weight in longer.items()}
    weights = np.array([ways[t] for t in range(1, customers + 1)])
    return weights / weights.sum()


@pytest.mark.parametrize("case", [(2, 0.3, 0.1, 0.5), (6, 1.5, 0.4, 0.7), (12, 0.2, 0.05, 0.3), (60, 2.0, 0.1, 0.6), (1000, 30.0, 0.01, 0.8)])
def test_seating_follows_the_exact_chances(case):
    customers, opening, more, less = case
    draws = 40_000
    tables = language_model.seat(np.full(draws, customers), np.full(draws, opening), np.full(draws, more), less, np.random.default_rng(5))
    want = exact_tables(*case)
    got = np.bincount(tables.astype(int), minlength=customers + 1)[1:] / draws
    assert abs(got - want).sum() / 2 < 0.03


def test_no_seat_for_a_dish_nobody_eats():
    tables = language_model.seat(np.array([0, 1, 10**9]), np.ones(3), np.zeros(3), 0.5, np.random.default_rng(1))
    assert tables[:2].tolist() == [0, 1] and 1 < tables[2] < 1000


def test_every_word_is_a_context_and_chances_sum_to_one(documents):
    # "rare" occurs twice among thousands of words, always before "bird".
    texts = [(k, prose(k, 40)) for k in range(100)] + [(200, "one rare bird"), (201, "a rare bird sat"), (202, None)]
    model = language_model.learn(documents(texts))
    words = {r.term: r for r in model.words.collect()}
    own = {(r.left, r.right): r.own for r in model.pairs.collect()}
    assert sum(w.chance for w in words.values()) + model.unknown == pytest.approx(1)
    for term in ["rare", "bird", "", "ba"]:
        context = words[term]
        after = [own.get((context.word, w.word), 0.0) + context.share * w.chance for w in words.values()]
        assert sum(after) + context.share * model.unknown == pytest.approx(1)
    after_rare = own[words["rare"].word, words["bird"].word]
    assert after_rare > 0.3 > 100 * words["bird"].chance


def test_scores_are_sums_of_the_models_chances(documents):
    texts = [(k, prose(k, 30)) for k in range(50)]
    model = language_model.learn(documents(texts))
    words = {r.term: r for r in model.words.collect()}
    own = {(r.left, r.right): r.own for r in model.pairs.collect()}
    new = [(1, prose(3, 10).upper()), (2, "ba  unseen\tba"), (3, ""), (4, "unseen unseen"), (5, "ba " * 5000)]
    got = {r.doc_id: r for r in language_model.sum_scores(documents(new), model).collect()}
    for doc_id, text in new:
        score, before = 0.0, words[""]
        for token in [*text.lower().split(), ""]:
            word = words.get(token)
            share = before.share if before else 1.0
            met = own.get((before.word, word.word), 0.0) if before and word else 0.0
            score += math.log10(met + share * (word.chance if word else model.unknown))
            before = word
        assert got[doc_id].score == pytest.approx(score)
        assert got[doc_id].n_tokens == len(text.split()) + 1


def test_scores_of_the_documents_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: (r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    tokens = {i: [w for w in t.translate({c: c + 32 for c in range(65, 91)}).translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w] + [None] for i, t in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(w for i, ws in tokens.items() if not held_out[i] for w in ws)
    total = sum(counts.values())
    least = total + 0.5 * (len(counts) + 1)
    scores = language_model.run_language_model(spark, folder)
    rows = scores.collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[r.doc_id], len(tokens[r.doc_id]), total)
        assert r.n_known == sum(w in counts for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / least) for w in tokens[r.doc_id]))
    new = [r for r in rows if r.held_out]
    assert sum(r.score for r in new) > sum(r.base_score for r in new)


def test_learning_and_scoring_leave_little_on_disk(spark, documents):
    before = set(child_names(spark, checkpoint_dir(spark)))
    rows = documents([(k, prose(k, 30)) for k in range(50)])
    assert language_model.score_texts(rows, rows).count() == 50
    # Of the tables that each sweep replaces, only the last one stays.
    names = [name.rsplit("-", 1)[0] for name in set(child_names(spark, checkpoint_dir(spark))) - before]
    assert names.count("restaurants") == names.count("tables") == 1 and "parent" not in names and "terms" not in names


def test_texts_are_read_a_few_times_only(spark, documents):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = documents([(k, prose(k, 30)) for k in range(50)]).select("doc_id", "text")
    watched = rows.mapInArrow(count, rows.schema)
    assert language_model.score_texts(watched, watched).count() == 50
    assert 0 < read.value <= 6 * 50


def test_pairs_and_scores_on_a_fine_grid(documents, monkeypatch):
    # Many small blocks, in two parts, and several copies of them for the texts.
    monkeypatch.setattr(language_model, "BLOCK_WORDS", 100)
    texts = [(k, prose(k, 30)) for k in range(50)]
    model = language_model.learn(documents(texts))
    assert model.bits > 1
    met = Counter()
    for _, text in texts:
        words = ["", *text.split(), ""]
        met.update(zip(words, words[1:]))
    words = {r.word: r.term for r in model.words.collect()}
    assert {(words[r.left], words[r.right]): r.met for r in model.pairs.collect()} == met
    chances = {r.term: r for r in model.words.collect()}
    own = {(words[r.left], words[r.right]): r.own for r in model.pairs.collect()}
    for r in language_model.sum_scores(documents(texts * 20), model).collect():
        tokens = ["", *dict(texts)[r.doc_id].split(), ""]
        want = sum(math.log10(own[pair] + chances[pair[0]].share * chances[pair[1]].chance) for pair in zip(tokens, tokens[1:]))
        assert r.score == pytest.approx(20 * want)
