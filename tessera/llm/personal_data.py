"""Finding and redacting e-mail addresses, IP addresses, card and phone numbers.

Strict rules find what is certain. Wider patterns propose further, overlapping
spans; boosted trees judge them by format and context, and a span is taken
when its probability reaches a threshold calibrated on held-out documents.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm._text import by_bytes, id_and_text, saved
from tessera.llm.boosting import BoostedTrees, Examples, quantile_cuts

KINDS = ("email", "ip", "card", "phone")
# Weight of a whole example. Whole numbers add up to the same in any order.
WHOLE = 1 << 20
# Scores are told apart in steps of this fraction to calibrate them.
SCORE_STEPS = 100_000
# Texts without any of these hold no candidate of any kind.
ANY_CANDIDATE = r"@|[\(\[] ?at ?[\)\]]|[0-9][0-9 ().-]{5,}[0-9]|[0-9]\.[0-9]+\.[0-9]"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only start where a run of digits does, which keeps the search linear.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Wider patterns: spelled-out or spaced addresses, and grouped digits.
_LOOSE_EMAIL = re.compile(
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?(?:@|[(\[] ?at ?[)\]]) ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?[A-Za-z0-9-]{1,63}){0,4}"
)
_LOOSE_NUMBER = re.compile(r"(?<![0-9])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,23}(?![0-9])")
_CONTEXT = {
    "email": re.compile(r"mail|contact|write|@", re.I),
    "ip": re.compile(r"\bip\b|host|server|address|addr", re.I),
    "card": re.compile(r"card|visa|pay|credit", re.I),
    "phone": re.compile(r"phone|call|tel|mobile|fax|\+[0-9]{0,3} ?$", re.I),
}


_DATE = re.compile(r"(?:19|20)[0-9]{2}[-.][0-9]{1,2}[-.][0-9]{1,2}(?:[ -].*)?|[0-9]{1,2}[-.][0-9]{1,2}[-.](?:19|20)[0-9]{2}")
_AT_SIGNS = (" (at) ", "(at)", " [at] ", " @ ")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Covered:
    """Stretches of a text that spans cover, kept apart and in order, to find overlaps by bisection."""

    def __init__(self, spans: Iterable[Span] = ()):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for span in sorted(spans, key=lambda s: s.start):
            if self.ends and span.start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], span.end)
            else:
                self.starts.append(span.start)
                self.ends.append(span.end)

    def meets(self, span: Span) -> bool:
        before = bisect_left(self.starts, span.end) - 1
        return before >= 0 and self.ends[before] > span.start

    def add(self, span: Span) -> None:
        """Cover a ``span`` that meets nothing so far."""
        at = bisect_left(self.starts, span.start)
        self.starts.insert(at, span.start)
        self.ends.insert(at, span.end)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def certain_spans(text: str) -> list[Span]:
    """Spans that follow the strict rules, by kind and start."""
    spans, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            spans.append(Span("email", start, domain.end()))
        last = domain.end() if domain else at + 1
        at = text.find("@", last)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            spans.append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(Span("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append(Span("phone", *m.span()))
    return spans


def candidate_spans(text: str) -> list[Span]:
    """Wide, possibly overlapping proposals; a number is proposed for each kind it may be."""
    spans = [Span("email", *m.span()) for m in _LOOSE_EMAIL.finditer(text)]
    for m in _LOOSE_NUMBER.finditer(text):
        n = sum(map(str.isdigit, m[0]))
        spans += [Span(k, *m.span()) for k, fits in (("ip", m[0].count(".") == 3), ("card", n >= 13), ("phone", n <= 15)) if fits]
    return spans


def _plain(found: str) -> str:
    """A candidate with its spelled-out signs written as such."""
    found = re.sub(r" ?[(\[] ?at ?[)\]] ?| @ ?|@ ", "@", found)
    return re.sub(r" ?[(\[] ?dot ?[)\]] ?", ".", found)


def is_known_wrong(text: str, span: Span, others: Covered) -> bool:
    """Whether a candidate can't be of its kind, rather than just being unconfirmed.

    ``others`` has the confirmed spans of other kinds.
    """
    found = _plain(text[span.start : span.end])
    if span.kind == "email":
        return "." not in found.partition("@")[2]
    if others.meets(span):
        return True
    groups = re.findall("[0-9]+", found)
    if span.kind == "ip":
        return len(groups) != 4 or any(len(g) > 3 or int(g) > 255 for g in groups)
    if span.kind == "card":
        digits = "".join(groups)
        return len(digits) > 19 or not passes_luhn(digits)
    # A bare number, a date or a dotted quad is no phone number.
    return len(groups) == 1 or found.count(".") == 3 or bool(_DATE.fullmatch(found))


def loosened(text: str, span: Span) -> tuple[str, Span] | None:
    """A confirmed span written in a form that only the wider patterns propose, with its context."""
    found, way = text[span.start : span.end], zlib.crc32(text[span.start : span.end].encode())
    if span.kind == "email":
        local, _, domain = found.partition("@")
        found = local + _AT_SIGNS[way % 4] + (domain.replace(".", " (dot) ") if way & 4 else domain)
    elif span.kind == "ip":
        found = found.replace(".", ". ")
    elif span.kind == "card":
        found = ".".join(re.findall("[0-9]{1,4}", re.sub("[ -]", "", found)))
    else:
        found = found[1:].lstrip()
    before = text[max(0, span.start - 24) : span.start]
    new = before + found + text[span.end : span.end + 24]
    place = Span(span.kind, len(before), len(before) + len(found))
    return next(((new, s) for s in candidate_spans(new) if s.kind == span.kind and Covered([place]).meets(s)), None)


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate, without the sign or spelling its strict rule asks for."""
    found = _plain(text[span.start : span.end])
    groups = [len(g) for g in re.findall("[0-9]+", found)]
    before, after = text[max(0, span.start - 24) : span.start], text[span.end : span.end + 1]
    tail = re.split(r"[@.]", found)[-1]
    return [
        KINDS.index(span.kind), len(found), sum(groups), len(groups), max(groups, default=0), groups[-1] if groups else 0,
        found.count(" "), found.count("-"), found.count("."), found.count("("), found.partition("@")[2].count("."),
        len(tail), tail.isalpha(), bool(_CONTEXT[span.kind].search(before)), before[-1:].isalnum(), after.isalnum(),
        passes_luhn("".join(re.findall("[0-9]", found)) or "1"),
    ]


class Judge(NamedTuple):
    """Boosted trees and, by kind, the probability from which a span is taken."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def accept(self, text: str, certain: list[Span]) -> list[Span]:
        """Candidates that pass and overlap neither a certain span nor a better candidate."""
        known = Covered(certain)
        spans = [s for s in candidate_spans(text) if not known.meets(s)]
        if not spans:
            return []
        chances = self.trees.predict(np.array([features(text, s) for s in spans], float))
        taken, places = [], Covered()
        for i in np.argsort(-chances, kind="stable"):
            if chances[i] >= self.thresholds[spans[i].kind] and not places.meets(spans[i]):
                taken.append(spans[i])
                places.add(spans[i])
        return taken


def lowest_certain(scores: np.ndarray, right: np.ndarray, weight: np.ndarray, precision: float) -> float:
    """The lowest of ascending ``scores`` whose calibrated chance of being right is ``precision`` or more.

    Isotonic calibration: neighbours in score order are pooled until the share
    of right labels never falls as the score rises. Infinite if no pool is
    right often enough.
    """
    pools: list[list[float]] = []
    for pool in zip(scores.tolist(), right.tolist(), weight.tolist(), strict=True):
        pools.append([*pool])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            _, more_right, more = pools.pop()
            pools[-1][1] += more_right
            pools[-1][2] += more
    return min((score for score, share, count in pools if share >= precision * count), default=np.inf)


def _examples(docs: DataFrame, spans_per_text: int) -> DataFrame:
    """Distinct feature rows of all ``docs``, with their ``weight`` and the part of it that is ``right``."""

    def judged(text: str) -> Iterator[tuple[list[float], bool, int]]:
        certain = certain_spans(text)
        own, others = ({k: Covered(s for s in certain if (s.kind == k) == same) for k in KINDS} for same in (True, False))
        candidates = candidate_spans(text)
        weight = WHOLE * spans_per_text // max(len(candidates), spans_per_text)
        for span in candidates:
            right = own[span.kind].meets(span)
            if right or is_known_wrong(text, span, others[span.kind]):
                yield features(text, span), right, weight
        weight = WHOLE * spans_per_text // max(len(certain), spans_per_text)
        for span in certain:
            if loose := loosened(text, span):
                yield features(*loose), True, weight

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            sums: dict[tuple, list[int]] = {}
            for doc_id, text in zip(*(c.to_pylist() for c in batch.filter(pc.match_substring_regex(batch["text"], ANY_CANDIDATE)).columns), strict=True):
                held = zlib.crc32(str(doc_id).encode()) % 5 == 0
                for row, right, weight in judged(text):
                    total = sums.setdefault((held, *map(float, row)), [0, 0])
                    total[0] += weight
                    total[1] += weight * right
            columns = [[key[0] for key in sums], [key[1:] for key in sums], *([total[i] for total in sums.values()] for i in (0, 1))]
            types = [pa.bool_(), pa.list_(pa.float64()), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["held", "row", "weight", "right"])

    found = id_and_text(docs).mapInArrow(examples, "held boolean, row array<double>, weight long, right long")
    summed = found.groupBy("held", "row").agg(F.sum("weight").alias("weight"), F.sum("right").alias("right"))
    return saved(summed.sortWithinPartitions("held", "row"), "examples")


def _blocks(rows: Iterator[tuple]) -> Iterator[Examples]:
    while block := list(islice(rows, 50_000)):
        features_of, weight, right = zip(*block, strict=True)
        yield Examples(np.array(features_of), np.array(weight) / WHOLE, np.array(right) / WHOLE)


def train_judge(docs: DataFrame, precision: float = 0.95, spans_per_text: int = 200) -> Judge:
    """Learn from the candidates of all documents.

    A text with more than ``spans_per_text`` candidates weighs no more than one
    with so many, and likewise for confirmed spans, so that a long list of
    addresses doesn't outweigh all else.

    A candidate counts as personal data when a strict rule confirms it, also
    when rewritten in a looser form, and as wrong when it can't be of its kind;
    others are left out, as they may be what the trees are to find. A
    fifth of the documents is held out to calibrate, per kind, the score from
    which at least ``precision`` of the candidates are right. A kind that
    never gets there adds nothing.
    """
    examples = _examples(docs, spans_per_text)
    thresholds = dict.fromkeys(KINDS, np.inf)
    train = examples.where("NOT held").select("row", "weight", "right")
    # All features are small whole numbers, so this table is small, too.
    values = train.select(F.posexplode("row").alias("feature", "value"), "weight", "right").groupBy("feature", "value")
    values = values.agg(F.sum("weight").alias("weight"), F.sum("right").alias("right")).toPandas().sort_values(["feature", "value"])
    if values.empty:
        return Judge(BoostedTrees(), thresholds)
    cuts = [quantile_cuts(own["value"].to_numpy(), own["weight"].to_numpy() / WHOLE) for _, own in values.groupby("feature")]
    # Every level of a tree is a small job over these blocks; each task returns one array of a fixed size.
    blocks = train.rdd.mapPartitions(_blocks).persist(StorageLevel.MEMORY_AND_DISK)
    trees = BoostedTrees().fit(values["right"].sum() / values["weight"].sum(), cuts, lambda sums: blocks.map(sums).reduce(np.add))
    blocks.unpersist()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"].flatten().to_numpy().reshape(batch.num_rows, -1)
            scores = np.floor(trees.predict(rows) * SCORE_STEPS) / SCORE_STEPS
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(scores), batch["weight"], batch["right"]], ["kind", "score", "weight", "right"])

    held = examples.where("held").select("row", "weight", "right").mapInArrow(score, "kind double, score double, weight long, right long")
    held = held.groupBy("kind", "score").agg(F.sum("weight").alias("weight"), F.sum("right").alias("right")).toPandas().sort_values("score")
    for kind, own in held.groupby("kind"):
        thresholds[KINDS[int(kind)]] = lowest_certain(own["score"].to_numpy(), own["right"].to_numpy(), own["weight"].to_numpy(), precision)
    return Judge(trees, thresholds)


def _per_text(docs: DataFrame, judge: Judge, build: Callable, schema: str) -> DataFrame:
    """Call ``build(text, certain, added)`` for every text; ``schema`` names its columns."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            maybe = pc.match_substring_regex(batch["text"], ANY_CANDIDATE).to_pylist()
            rows = []
            for hit, text in zip(maybe, batch["text"], strict=True):
                text = text.as_py() if hit else None
                certain = certain_spans(text) if hit else []
                rows.append(build(text, certain, judge.accept(text, certain) if hit else []))
            yield from _with_columns(batch, rows)

    def _with_columns(batch: pa.RecordBatch, rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
        yield pa.RecordBatch.from_arrays([batch[n] for n in kept] + columns, kept + names)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    new = to_arrow_schema(StructType.fromDDL(schema))
    names, types = new.names, new.types
    kept = [c for c in docs.columns if c not in names]
    old = [f for f in docs.schema.fields if f.name in kept]
    return docs.mapInArrow(find, StructType(old + StructType.fromDDL(schema).fields))


def find_personal_data(docs: DataFrame, judge: Judge | None = None) -> DataFrame:
    """``doc_id`` and its ``certain`` and ``added`` spans (kind, start, end in code points).

    One row comes back for each row given; a null or empty text has no spans.
    Other columns are ignored.
    """
    one = "array<struct<kind: string, start: long, end: long>>"
    found = _per_text(
        id_and_text(docs), judge or train_judge(docs),
        lambda text, certain, added: ([s._asdict() for s in certain], [s._asdict() for s in added]),
        f"certain {one}, added {one}",
    )
    return found.select("doc_id", "certain", "added")


def redact(docs: DataFrame, judge: Judge | None = None) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, e.g. ``[EMAIL]``.

    Overlapping spans give one mark, that of the first. A null text stays null.
    """

    def hide(text: str | None, certain: list[Span], added: list[Span]) -> tuple[str | None]:
        if text is None or not certain and not added:
            return (None,)
        parts, at = [], 0
        for span in sorted(certain + added, key=lambda s: s.start):
            if span.start >= at:
                parts += [text[at : span.start], f"[{span.kind.upper()}]"]
            at = max(at, span.end)
        return ("".join(parts) + text[at:],)

    judge = judge or train_judge(docs)
    columns = docs.columns
    # In one column, the others can't clash with those added here.
    rest = F.struct(F.lit(True), *(F.col(f"`{c}`") for c in columns if c != "text")).alias("rest")
    named = docs.select(rest, F.col("text").isNull().alias("missing"), F.coalesce("text", F.lit("")).alias("text"))
    hidden = _per_text(named, judge, hide, "redacted string")
    text = F.when(~F.col("missing"), F.coalesce("redacted", "text")).alias("text")
    return hidden.select(*[text if c == "text" else F.col(f"rest.`{c}`") for c in columns])


def _joined(spans: str) -> Column:
    """Spans as comma-joined kind:start:end, by kind and start."""
    order = f"array_position(array('{"', '".join(KINDS)}'), s.kind)"
    return F.expr(
        f"array_join(transform(array_sort(transform({spans}, s -> struct({order} AS k, s.start AS b, s.end AS e, s.kind AS kind))),"
        " s -> concat_ws(':', s.kind, s.b, s.e)), ',')"
    )


def run_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table: counts per kind and all spans."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    counts = [F.expr(f"CAST(size(filter(certain, s -> s.kind = '{k}')) AS long)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined("certain"), 256).alias("base_sha256"), _joined("concat(certain, added)").alias("spans"))
