"""Scoring texts with a hierarchical Pitman-Yor language model.

Words are customers of Chinese restaurants. Every word has a restaurant for
what follows it, however rare it is. All these context restaurants share one
parent, which they send a customer to for each table they open. Seatings are
sampled by Gibbs sweeps, and predictive probabilities are averaged over them.

Pairs of neighbouring words lie in a square grid of blocks: the slice of the
left word names the row, that of the right word the column. A row of a table
holds a whole block or slice, its numbers packed into binary columns. In each
sweep, blocks tell slices how many tables their pairs have, and slices tell
blocks the chances of their words. Only pairs met twice or more take part: a pair
met once always has one table, and so has a word used once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm._text import Words, by_bytes, hash_words, id_and_text, saved, split_words
from tessera.llm.terms import FREQUENT_SHARE, count_terms, sum_over_terms
from tessera.session import dropping_shuffles, fresh_folder, remove_folder

STRENGTH = 1.0
SWEEPS = 5
BURN_IN = 2
# Up to so many customers of a dish are seated by exact chances.
FEW = 64
# Seatings drawn for a dish with more customers, of which one is chosen by its weight.
CANDIDATES = 4
# The grid gets finer with the text, so that a block has about this many words at most.
BLOCK_WORDS = 2_000_000
# Texts are dealt to the grid in so many parts, of which one is on disk at a time.
PARTS = 2

# What packed columns hold; all others hold doubles.
TYPES = {
    **dict.fromkeys(["word", "lefts", "rights", "pairs"], np.uint64), **dict.fromkeys(["left", "right"], np.int32),
    **dict.fromkeys(["met", "tables", "all_tables", "uses", "opened", "sent", "sizes"], np.int64), **dict.fromkeys(["as_left", "as_right"], bool),
}
Row = dict[str, np.ndarray | int]


class Model(NamedTuple):
    """A learned model.

    ``words`` has ``term`` ("" ends a text), ``word`` (its hash), ``uses``,
    ``chance`` (in the parent restaurant) and ``share`` (what the word's own
    restaurant leaves to the parent). ``blocks`` has the pairs met in training,
    which ``pairs`` lists. ``unknown`` is the chance of a word never seen,
    ``less`` the discount of the context restaurants, and words have
    ``2 ** bits`` slices.
    """

    words: DataFrame
    blocks: DataFrame
    tokens: int
    types: int
    unknown: float
    less: float
    bits: int

    @property
    def pairs(self) -> DataFrame:
        """The hashes ``left`` and ``right``, ``met``, and ``own``, the chance of ``right`` after ``left`` beyond the parent's part."""
        less = self.less

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                sides = [row["lefts"][row["left"]].view(np.int64), row["rights"][row["right"]].view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in [*sides, _met(row), _own_chance(row, less)]], ["left", "right", "met", "own"])

        return self.blocks.mapInArrow(unpack, "left long, right long, met long, own double")


class Latest:
    """A table of which only the version saved last is kept."""

    def __init__(self, name: str):
        self.name, self.folder = name, None

    def save(self, frame: DataFrame) -> DataFrame:
        """Write ``frame``, which may read the version before, and read it back."""
        spark, old = frame.sparkSession, self.folder
        self.folder = fresh_folder(spark, self.name)
        frame.write.parquet(self.folder, compression="zstd")
        if old:
            remove_folder(spark, old)
        return spark.read.schema(frame.schema).parquet(self.folder)


def lower_words(texts: pa.Array) -> Words:
    """Words without case for A-Z, and "" as the end of each text."""
    words = split_words(texts, lower=True)
    codes = np.insert(words.codes, words.starts[1:], len(words.vocabulary))
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([""], words.vocabulary.type)])
    return Words(codes, words.starts + np.arange(len(words.starts)), vocabulary)


def words_before(words: Words) -> np.ndarray:
    """The code of the word before each word; a text starts after an end."""
    return np.concatenate([[len(words.vocabulary) - 1], words.codes[:-1]])


def name_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Each pair of hashes as one number."""
    return (left << np.uint64(1) | left >> np.uint64(63)) ^ right


def _ways_to_seat(most: int, less: float) -> np.ndarray:
    """The log weight of all ways to seat n customers at t tables, at ``[n, t - 1]``, but for what opening tables weighs."""
    ways = np.full((most + 1, most), -np.inf)
    ways[1, 0] = 0
    tables = np.arange(1, most + 1)
    for seated in range(1, most):
        joined = ways[seated] + np.log(np.maximum(seated - less * tables, 1e-300))
        ways[seated + 1] = np.logaddexp(joined, np.append(-np.inf, ways[seated, :-1]))
    return ways


def seat(customers: np.ndarray, opening: np.ndarray, more: np.ndarray, less: float, rng: np.random.Generator) -> np.ndarray:
    """Take away all customers of each dish, seat them again, and return their tables.

    A second table weighs ``opening + more``, each further one ``more`` more;
    those seated weigh their number, less ``less`` for each table. Up to
    ``FEW`` customers, the number of tables is drawn with its exact chance.
    """
    tables, ways = np.minimum(customers, 1).astype(float), _ways_to_seat(FEW, less)
    order = np.argsort(customers, kind="stable")
    bounds = np.searchsorted(customers[order], np.arange(FEW + 2))
    for count in range(2, FEW + 1):
        for start in range(bounds[count], bounds[count + 1], 1 << 14):
            dishes = order[start : min(start + (1 << 14), bounds[count + 1])]
            weight = np.zeros((count, len(dishes)))
            weight[1:] = np.log(opening[dishes] + more[dishes] * np.arange(1, count)[:, None]).cumsum(axis=0)
            weight += ways[count, :count, None]
            chances = np.exp(weight - weight.max(axis=0)).cumsum(axis=0)
            tables[dishes] = 1 + (chances[:-1] < rng.random(len(dishes)) * chances[-1]).sum(axis=0)
    for start in range(bounds[-1], len(order), 1 << 14):
        dishes = order[start : start + (1 << 14)]
        tables[dishes] = _seat_many(customers[dishes], opening[dishes], more[dishes], less, rng)
    return tables


def _seat_many(customers: np.ndarray, opening: np.ndarray, more: np.ndarray, less: float, rng: np.random.Generator) -> np.ndarray:
    """``seat`` for many customers a dish.

    They are seated one after the other, from the 64th on in groups of a
    32nd of those seated, within which the weights hardly change. Among
    several such seatings one is chosen by how much likelier it is than the
    way it was drawn.
    """
    size = (CANDIDATES, len(customers))
    tables, weight = np.ones(size), rng.gumbel(size=size)
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        group = np.minimum(max(1, seated // 32), customers[active] - seated).astype(np.int64)
        before = seated + (group - 1) / 2
        new = opening[active] + more[active] * tables[:, active]
        old = np.maximum(before - less * tables[:, active], 1 - less)
        # A table more makes the seats of all later customers lighter.
        later = (before / customers[active]) ** (less - np.minimum(more[active], less))
        opened = rng.binomial(group, new * later / (new * later + old))
        weight[:, active] += group * np.log(new * later + old) - opened * np.log(later)
        tables[:, active] += opened
        seated += max(1, seated // 32)
        active = active[customers[active] > seated]
    return tables[weight.argmax(axis=0), np.arange(len(customers))]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Row]:
    """Rows with their packed columns as arrays, without those that are null."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch[name][k] for name in batch.schema.names if batch[name][k].is_valid}
            yield {n: np.frombuffer(v.as_buffer(), TYPES.get(n, float)) if pa.types.is_binary(v.type) else v.as_py() for n, v in row.items()}


def _packed(rows: Iterable[Row], schema: str) -> pa.RecordBatch:
    rows, columns = list(rows), [column.split() for column in schema.split(", ")]
    types = {"long": pa.int64(), "binary": pa.binary()}

    def pack(name: str, value: np.ndarray | int | None) -> bytes | int | None:
        return np.asarray(value, TYPES.get(name, float)).tobytes() if isinstance(value, np.ndarray) else value

    return pa.RecordBatch.from_arrays([pa.array([pack(n, r.get(n)) for r in rows], types[t]) for n, t in columns], [n for n, _ in columns])


def _each(frame: DataFrame, change: Callable[[Row], Iterable[Row]], schema: str) -> DataFrame:
    """The rows that ``change`` makes of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            for new in change(row):
                yield _packed([new], schema)

    return frame.mapInArrow(run, schema)


def _meet(frames: list[DataFrame], key: str, change: Callable[[list[Row]], Iterable[Row]], schema: str) -> DataFrame:
    """The rows that ``change`` makes of all rows with the same ``key``."""

    def run(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_packed(change(list(_rows(table.to_batches()))), schema)])

    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), frames).groupBy(key).applyInArrow(run, schema)


def _cut(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A packed column whose row i holds ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _slices(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(1) >> np.uint64(63 - bits)).astype(np.int64)


def _by_block(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts by block, and where each block starts in it, with the end."""
    order = np.argsort(blocks.astype(np.min_scalar_type(blocks.max(initial=0))), kind="stable")
    starts = np.flatnonzero(np.diff(blocks[order], prepend=-1))
    return order, np.append(starts, len(order))


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the ``wanted`` numbers are in the sorted ``known`` ones, and whether they are there."""
    if not len(known):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


def _hashed(counts: DataFrame) -> DataFrame:
    def add_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("word", pa.array(hash_words(batch["term"]).view(np.int64)))

    return counts.mapInArrow(add_hash, "term string, uses long, word long")


def _discount(once: int | None, twice: int | None) -> float:
    """The discount that fits the numbers of dishes eaten once and twice."""
    once, twice = once or 0, twice or 0
    return float(np.clip((once + 0.5) / (once + 2 * twice + 1), 0.05, 0.95))


# Columns of the tables of a whole block or slice each.
PAIRS = "block long, lefts binary, rights binary, left binary, right binary, met binary, tables binary, all_tables binary, once long, twice long"
BLOCKS = "block long, lefts binary, rights binary, left binary, right binary, met binary, mean_tables binary, uses binary, share binary, chance binary"
SLICES = (
    "slice long, word binary, uses binary, tables binary, opened binary, sent binary, as_left binary, as_right binary, "
    "chance_now binary, chance binary, share binary, once long, twice long, all_sent long, all_tables_now long"
)


def _count_pairs(texts: DataFrame, bits: int, part: int, parts: int) -> DataFrame:
    """Two rows for each block: pairs met once, without ``met``, and all others, with one table each."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 6 << 20):
            words = lower_words(batch["text"])
            hashes, size = hash_words(words.vocabulary), len(words.vocabulary)
            slices = _slices(hashes, bits)
            own = (slices % parts == part)[words.codes]
            pairs, met = np.unique(words_before(words)[own] * size + words.codes[own], return_counts=True)
            left, right = pairs // size, pairs % size
            blocks = slices[left] << bits | slices[right]
            order, bounds = _by_block(blocks)
            columns = [_cut(c[order], bounds) for c in (hashes[left], hashes[right], met)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks[order][bounds[:-1]]), *columns], ["block", "lefts", "rights", "met"])

    def merge(rows: list[Row]) -> Iterator[Row]:
        lefts, left = np.unique(np.concatenate([r["lefts"] for r in rows]), return_inverse=True)
        rights, right = np.unique(np.concatenate([r["rights"] for r in rows]), return_inverse=True)
        pairs = left * len(rights) + right
        del left, right
        order = np.argsort(pairs)
        pairs = pairs[order]
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        met = np.add.reduceat(np.concatenate([r["met"] for r in rows])[order], starts)
        pairs = pairs[starts]
        for again in (False, True):
            own = (met > 1) == again
            left_used, left = np.unique(pairs[own] // len(rights), return_inverse=True)
            right_used, right = np.unique(pairs[own] % len(rights), return_inverse=True)
            row = {"block": rows[0]["block"], "lefts": lefts[left_used], "rights": rights[right_used], "left": left, "right": right}
            counts = {"met": met[own], "tables": np.ones(own.sum()), "all_tables": np.zeros(own.sum()), "twice": int((met == 2).sum())}
            yield row | (counts if again else {"once": len(left)})

    return _meet([texts.mapInArrow(deal, "block long, lefts binary, rights binary, met binary")], "block", merge, PAIRS)


def _slice_words(words: DataFrame, bits: int) -> DataFrame:
    """Slices of the words used twice or more, each sorted by hash."""

    def gather(table: pa.Table) -> pa.Table:
        word, uses = table["word"].to_numpy().view(np.uint64), table["uses"].to_numpy()
        order, none = np.argsort(word), np.zeros(len(word))
        row = {"slice": table["slice"][0].as_py(), "word": word[order], "uses": uses[order], "tables": none + 1, "chance": none, "share": none}
        return pa.Table.from_batches([_packed([row], SLICES)])

    piece = F.expr(f"shiftrightunsigned(shiftrightunsigned(word, 1), {63 - bits})").alias("slice")
    return words.where("uses > 1").select(piece, "word", "uses").groupBy("slice").applyInArrow(gather, SLICES)


def _tell_slices(pairs: DataFrame, bits: int) -> DataFrame:
    """For the words of each block, how many more tables than meetings their pairs have (less than none)."""

    def tell(row: Row) -> Iterator[Row]:
        more = row["tables"] - row["met"]
        yield {"slice": row["block"] >> bits, "lefts": row["lefts"], "opened": np.bincount(row["left"], more, len(row["lefts"]))}
        yield {"slice": row["block"] & (1 << bits) - 1, "rights": row["rights"], "sent": np.bincount(row["right"], more, len(row["rights"]))}

    return _each(pairs, tell, "slice long, lefts binary, opened binary, rights binary, sent binary")


def _count_customers(rows: list[Row]) -> Iterator[Row]:
    """A slice with the tables ``opened`` by its words as contexts, and the customers ``sent`` to the parent for them."""
    for own in (row for row in rows if "uses" in row):
        # A word has as many uses as its pairs have meetings, on either side.
        new = {"opened": own["uses"].copy(), "sent": own["uses"].copy()}
        new |= {seen: np.zeros(len(own["uses"]), bool) for seen in ("as_left", "as_right")}
        for row in rows:
            for side, name, seen in (("lefts", "opened", "as_left"), ("rights", "sent", "as_right")):
                if side in row:
                    at = np.searchsorted(own["word"], row[side])
                    new[name][at] += row[name]
                    new[seen][at] = True
        yield own | new | {"once": int((new["sent"] == 1).sum()), "twice": int((new["sent"] == 2).sum())}


def _seat_words(slices: DataFrame, less: float, all_tables: int, types: int, seed: int) -> DataFrame:
    """Seat the customers of the parent restaurant again."""

    def change(row: Row) -> Iterator[Row]:
        opening = (STRENGTH + less * (all_tables - row["tables"])) / (types + 1)
        tables = seat(row["sent"], opening, np.full(len(opening), less / (types + 1)), less, np.random.default_rng([seed, row["slice"]]))
        yield row | {"tables": tables, "all_sent": int(row["sent"].sum()), "all_tables_now": int(tables.sum())}

    return _each(slices, change, SLICES)


def _add_chances(slices: DataFrame, parent_less: float, rest: float, all_sent: int, less: float, kept: int) -> DataFrame:
    """Add what follows from the present seating; ``kept`` tells whether it counts for the averages."""

    def change(row: Row) -> Iterator[Row]:
        chance = (row["sent"] - parent_less * row["tables"] + rest) / (STRENGTH + all_sent)
        share = (STRENGTH + less * row["opened"]) / (STRENGTH + row["uses"])
        yield row | {"chance_now": chance, "chance": row["chance"] + kept * chance, "share": row["share"] + kept * share}

    return _each(slices, change, SLICES)


def _tell_blocks(slices: DataFrame, bits: int, of_left: list[str], of_right: str, every: bool) -> DataFrame:
    """Columns of words for all blocks that have them as left words, and one for those that have them as right words.

    Unless ``every`` word is asked for, only those in pairs met again are told.
    """

    def tell(row: Row) -> Iterator[Row]:
        left, right = (slice(None) if every else row[seen] for seen in ("as_left", "as_right"))
        of_lefts = {name: row[name][left] for name in ["word", *of_left]}
        of_rights = {name: row[name][right] for name in ["word", of_right]}
        for other in range(1 << bits):
            yield {"block": row["slice"] << bits | other} | of_lefts
            yield {"block": other << bits | row["slice"]} | of_rights

    return _each(slices, tell, "block long, " + ", ".join(f"{name} binary" for name in ["word", *of_left, of_right]))


def _told(rows: list[Row], name: str, words: np.ndarray, otherwise: float = 0.0) -> np.ndarray:
    """What slices told about ``words``; they don't know those used once."""
    values = np.full(len(words), otherwise)
    for row in rows:
        if "word" in row and name in row:
            at, found = _find(row["word"], words)
            values[found] = row[name][at[found]]
    return values


def _seat_pairs(pairs: DataFrame, told: DataFrame, less: float, kept: int, seed: int) -> DataFrame:
    """Seat the customers of the context restaurants again."""

    def change(rows: list[Row]) -> Iterator[Row]:
        for row in (row for row in rows if "left" in row):
            chance = _told(rows, "chance_now", row["rights"])[row["right"]]
            opened = _told(rows, "opened", row["lefts"])[row["left"]]
            opening = (STRENGTH + less * (opened - row["tables"])) * chance
            tables = seat(row["met"], opening, less * chance, less, np.random.default_rng([seed, row["block"]]))
            yield row | {"tables": tables, "all_tables": row["all_tables"] + kept * row["tables"]}

    return _meet([pairs, told], "block", change, PAIRS)


def _finish_pairs(pairs: list[DataFrame], rare: dict[str, float], samples: int) -> DataFrame:
    """Blocks with the averages of their pairs and words; ``rare`` has those of a word used once."""

    def change(rows: list[Row]) -> Iterator[Row]:
        for row in (row for row in rows if "left" in row):
            words = {name: _told(rows, name, row["lefts"], rare[name]) for name in ("uses", "share")}
            words["chance"] = _told(rows, "chance", row["rights"], rare["chance"])
            yield row | words | ({"mean_tables": (row["all_tables"] + row["tables"]) / samples} if "met" in row else {})

    return _meet(pairs, "block", change, BLOCKS)


def _mean(slices: DataFrame, samples: int) -> DataFrame:
    return _each(slices, lambda row: [row | {name: row[name] / samples for name in ("chance", "share")}], SLICES)


def _list_words(slices: DataFrame) -> DataFrame:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            columns = [row["word"].view(np.int64), row["chance"], row["share"]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "chance", "share"])

    return slices.mapInArrow(unpack, "word long, chance double, share double")


def _met(row: Row) -> np.ndarray:
    return row["met"] if "met" in row else np.ones(len(row["left"]), np.int64)


def _own_chance(row: Row, less: float) -> np.ndarray:
    """The chance of each pair's right word after the left one, beyond the parent's part."""
    return (_met(row) - less * row.get("mean_tables", 1.0)) / (STRENGTH + row["uses"][row["left"]])


def _gains(row: Row, less: float) -> tuple[np.ndarray, np.ndarray]:
    """The names of pairs, and what their own chances add to the log10 of the parent's part."""
    left, right = row["left"], row["right"]
    gains = np.log10(1 + _own_chance(row, less) / (row["share"][left] * row["chance"][right]))
    return name_pairs(row["lefts"][left], row["rights"][right]), gains


def learn(texts: DataFrame) -> Model:
    """Learn a model of the column ``text``; it has a restaurant for every word that occurs."""
    with dropping_shuffles(texts.sparkSession):
        return _learn(texts)


def _learn(texts: DataFrame) -> Model:
    vocabulary, restaurants, seats = Latest("words"), Latest("restaurants"), Latest("tables")
    texts = texts.select(F.coalesce("text", F.lit("")).alias("text"))
    words = vocabulary.save(_hashed(count_terms(texts, lower_words)))
    tokens, types, rare = words.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count("*"), F.count_if(F.col("uses") == 1)).first()
    bits = max(0, int(np.ceil(np.log2(max(tokens, 1) / BLOCK_WORDS) / 2)))
    parts = [Latest("pairs") for _ in range(min(PARTS, 1 << bits))]
    pairs = [latest.save(_count_pairs(texts, bits, part, len(parts))) for part, latest in enumerate(parts)]
    again = reduce(DataFrame.unionAll, pairs)
    less = _discount(*again.agg(F.sum("once"), F.sum("twice")).first())
    again, state = again.where("once IS NULL"), restaurants.save(_slice_words(words, bits))
    parent_less, parent_tables, unknown, rare_chance = None, types, 0.0, 0.0
    for sweep in range(SWEEPS):
        counted = _meet([state, _tell_slices(again, bits)], "slice", _count_customers, SLICES)
        if parent_less is None:
            once, twice = counted.agg(F.sum("once"), F.sum("twice")).first()
            parent_less = _discount((once or 0) + rare, twice)
        parent = restaurants.save(_seat_words(counted, parent_less, parent_tables, types, 2 * sweep))
        sent, parent_tables = (rare + (n or 0) for n in parent.agg(F.sum("all_sent"), F.sum("all_tables_now")).first())
        rest = (STRENGTH + parent_less * parent_tables) / (types + 1)
        kept = int(sweep >= BURN_IN)
        unknown += kept * rest / (STRENGTH + sent)
        rare_chance += kept * (1 - parent_less + rest) / (STRENGTH + sent)
        state = _add_chances(parent, parent_less, rest, sent, less, kept)
        if sweep < SWEEPS - 1:
            told = _tell_blocks(state, bits, ["opened"], "chance_now", every=False)
            again = seats.save(_seat_pairs(again, told, less, kept, 2 * sweep + 1))
    samples = SWEEPS - BURN_IN
    rare_word = {"uses": 1, "chance": rare_chance / samples, "share": (STRENGTH + less) / (STRENGTH + 1)}
    state = _mean(state, samples)
    known = vocabulary.save(words.join(_list_words(state), "word", "left").na.fill({n: rare_word[n] for n in ("chance", "share")}))
    told = _tell_blocks(state, bits, ["uses", "share"], "chance", every=True)
    for part, latest in enumerate(parts):
        own = F.col("block") % len(parts) == part
        rows = [pairs[part].where("once IS NOT NULL"), again.where(own), told.where(own)]
        pairs[part] = latest.save(_finish_pairs(rows, rare_word, samples))
    return Model(known, reduce(DataFrame.unionAll, pairs), tokens, types, unknown / samples, less, bits)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score all ``docs`` with a model of the ``training`` documents.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (smoothed word
    frequencies) and ``score``, the model's log10 probability of the text;
    ``10 ** (-score / n_tokens)`` is its perplexity. Words are split at ASCII
    white space, without case for A-Z. A null text counts as empty: an end
    only. Rows that share a ``doc_id``, null included, are summed. Without
    training documents all words are equally unknown.
    """
    return sum_scores(docs, learn(training))


def sum_scores(docs: DataFrame, model: Model) -> DataFrame:
    """The scores of ``score_texts`` by a model learned before."""
    # All values are relative to a word never seen. A word counts with its
    # chance in the parent, and with what its own restaurant leaves to the
    # parent for the next word; a pair met in training adds its own part.
    words = model.words.select(
        "term", "uses", F.log10((F.col("uses") + 0.5) / 0.5).alias("base_score"),
        F.log10(F.col("chance") * F.col("share") / model.unknown).alias("score"), F.lit(1.0).alias("n_known"),
    )
    nothing = {"base_score": 0.0, "score": 0.0, "n_known": 0.0}

    often = _frequent_pairs(model)

    def measure(batch: pa.RecordBatch, words: Words) -> list[np.ndarray]:
        names, gains = often.value
        hashes = hash_words(words.vocabulary)
        at, found = _find(names, name_pairs(hashes[words_before(words)], hashes[words.codes]))
        return [np.diff(words.starts), np.bincount(words.owners()[found], gains[at[found]], batch.num_rows).astype(float)]

    texts, own = id_and_text(docs), {"n_tokens": "long", "often": "double"}
    with dropping_shuffles(docs.sparkSession):
        by_word = saved(sum_over_terms(texts, lower_words, words, nothing, own, measure), "word-scores")
        # Many more texts than the model was learned from meet several copies of it.
        copies = 1 + (by_word.agg(F.sum("n_tokens")).first()[0] or 0) // (4 * max(model.tokens, BLOCK_WORDS))
        parts = min(PARTS, 1 << model.bits)
        by_pair = [saved(_sum_pairs(texts, model, often, copies, part, parts), "pair-scores") for part in range(parts)]
    sums = reduce(DataFrame.unionByName, [by_word.withColumn("score", F.col("score") + F.col("often")).drop("often"), *(
        scores.select("doc_id", "score", *(F.lit(0).alias(n) for n in ("n_tokens", "base_score", "n_known"))) for scores in by_pair
    )])
    sums = sums.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ["n_tokens", *nothing]))
    base_unknown = float(np.log10(0.5 / (model.tokens + 0.5 * (model.types + 1))))
    return sums.select(
        "doc_id", "n_tokens", F.col("n_known").cast("long").alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.col("n_tokens") * base_unknown).alias("base_score"),
        (F.col("score") + F.col("n_tokens") * float(np.log10(model.unknown))).alias("score"),
    )


def _frequent_pairs(model: Model) -> Broadcast:
    """Names, in order, and gains of the pairs with a millionth of all meetings or more, so never more than a million."""
    least, less = model.tokens * FREQUENT_SHARE, model.less

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            frequent, (names, gains) = row["met"] > least, _gains(row, less)
            yield pa.RecordBatch.from_arrays([pa.array(names[frequent].view(np.int64)), pa.array(gains[frequent])], ["pair", "gain"])

    found = model.blocks.where("met IS NOT NULL").mapInArrow(pick, "pair long, gain double").toPandas()
    names = found["pair"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(names)
    return model.blocks.sparkSession.sparkContext.broadcast((names[order], found["gain"].to_numpy(float)[order]))


def _sum_pairs(texts: DataFrame, model: Model, often: Broadcast, copies: int, part: int, parts: int) -> DataFrame:
    """What the pairs of one part of the grid add to the ``score`` of each document, but for those met ``often``."""
    bits, less = model.bits, model.less

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copy = TaskContext.get().partitionId() % copies
        for batch in by_bytes(batches, 6 << 20):
            words = lower_words(batch["text"])
            hashes = hash_words(words.vocabulary)
            slices = _slices(hashes, bits)
            own = np.flatnonzero((slices % parts == part)[words.codes])
            left, right = words_before(words), words.codes
            pairs = name_pairs(hashes[left[own]], hashes[right[own]])
            rare = ~_find(often.value[0], pairs)[1]
            own, pairs = own[rare], pairs[rare]
            blocks, owners = slices[left[own]] << bits | slices[right[own]], words.owners()[own]
            order, _ = _by_block(blocks)
            blocks, owners = blocks[order], owners[order]
            # A run has the pairs of one document in one block.
            runs = np.flatnonzero((np.diff(blocks, prepend=-1) != 0) | (np.diff(owners, prepend=-1) != 0))
            bounds = np.append(np.flatnonzero(np.diff(blocks[runs], prepend=-1)), len(runs))
            ends = np.append(runs, len(blocks))
            ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), batch["doc_id"].take(pa.array(owners[runs])))
            columns = [pa.array(blocks[runs[bounds[:-1]]]), pa.array(np.full(len(ids), copy)), ids, _cut(np.diff(ends), bounds), _cut(pairs[order], ends[bounds])]
            yield pa.RecordBatch.from_arrays(columns, ["block", "copy", "ids", "sizes", "pairs"])

    def add(table: pa.Table) -> pa.Table:
        rows = list(_rows(table.drop(["ids"]).to_batches()))
        known = (_gains(row, less) for row in rows if "left" in row)
        names, gains = (np.concatenate(side) for side in zip((np.zeros(0, np.uint64), np.zeros(0)), *known))
        order = np.argsort(names)
        names, gains, sums = names[order], gains[order], [np.zeros(0)]
        for row in (row for row in rows if "sizes" in row):
            at, found = _find(names, row["pairs"])
            values = np.zeros(len(at))
            values[found] = gains[at[found]]
            sums.append(np.add.reduceat(values, np.cumsum(row["sizes"]) - row["sizes"]))
        return pa.table([pc.list_flatten(table["ids"]), np.concatenate(sums)], ["doc_id", "score"])

    dealt = texts.mapInArrow(deal, "block long, copy long, ids array<long>, sizes binary, pairs binary")
    blocks = model.blocks.where(F.col("block") % parts == part).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<long>")))
    met = dealt.unionByName(blocks, allowMissingColumns=True).groupBy("block", "copy").applyInArrow(add, "doc_id long, score double")
    return met.groupBy("doc_id").agg(F.sum("score").alias("score"))


def run_language_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of the ``documents`` table by a model of four fifths of it; the rest is held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
