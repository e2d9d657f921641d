"""Summing values of terms over the documents that use them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm._text import Words, by_bytes

# A term is frequent from this share of all uses on, so at most a million terms
# are; with the length bound they take less than 100 MB in a broadcast.
FREQUENT_SHARE = 1 / 1_000_000
FREQUENT_MAX_CHARS = 64


def count_terms(texts: DataFrame, split: Callable[[pa.Array], Words]) -> DataFrame:
    """``term`` and its number of ``uses`` over all rows of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            words = split(batch["text"])
            uses = np.bincount(words.codes, minlength=len(words.vocabulary))
            used = pa.array(uses > 0)
            yield pa.RecordBatch.from_arrays([words.vocabulary.filter(used), pa.array(uses).filter(used)], ["term", "uses"])

    return texts.mapInArrow(count, "term string, uses long").groupBy("term").agg(F.sum("uses").alias("uses"))


def sum_over_terms(
    texts: DataFrame,
    split: Callable[[pa.Array], Words],
    terms: DataFrame,
    unknown: dict[str, float],
    own: dict[str, str],
    measure: Callable[[pa.RecordBatch, Words], list[np.ndarray]],
) -> DataFrame:
    """Per ``doc_id``, the sums of term values over all uses, and of the document's own measures.

    ``terms`` has ``term``, ``uses`` and the value columns that ``unknown``
    names; ``unknown`` gives the values of a term that is missing there.
    ``measure`` returns one array per column of ``own`` (name to type).

    Values of frequent terms are broadcast (their number has a fixed bound);
    all others meet their documents in a shuffled join.
    """
    values = list(unknown)
    total = terms.agg(F.sum("uses")).first()[0] or 0
    frequent = (F.col("uses") > total * FREQUENT_SHARE) & (F.length("term") <= FREQUENT_MAX_CHARS)
    known = terms.where(frequent).select("term", *values).toPandas()
    lookup = texts.sparkSession.sparkContext.broadcast((known["term"].tolist(), known[values].to_numpy(float)))
    schema = "doc_id long, term string, freq long, " + ", ".join([f"{n} {t}" for n, t in own.items()] + [f"sum_{v} double" for v in values])
    names = [part.split()[0] for part in schema.split(", ")]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_terms, table = lookup.value
        frequent_terms = pa.array(frequent_terms, pa.string())
        table = np.vstack([table, np.zeros(len(values))])
        for batch in by_bytes(batches, 6 << 20):
            words = split(batch["text"])
            n_texts, size = batch.num_rows, max(len(words.vocabulary), 1)
            at = pc.fill_null(pc.index_in(words.vocabulary, frequent_terms), -1).to_numpy(zero_copy_only=False)
            owners = words.owners()
            sums = [np.bincount(owners, column[at][words.codes], n_texts) for column in table.T]
            rare = at[words.codes] < 0
            pairs, uses = np.unique(owners[rare] * size + words.codes[rare], return_counts=True)
            # One row per document carries what is known so far. Its key joins
            # no term, as terms have no space inside, and spreads evenly.
            ids = batch["doc_id"]
            keys = pc.binary_join_element_wise("a document", pc.fill_null(ids.cast(pa.string()), "null"), " ")
            measures = [*measure(batch, words), *sums]
            rows = [
                pa.concat_arrays([ids, ids.take(pa.array(pairs // size))]),
                pa.concat_arrays([keys, words.vocabulary.take(pa.array(pairs % size))]),
                pa.array(np.concatenate([np.zeros(n_texts, np.int64), uses])),
                *(pa.array(np.concatenate([m, np.zeros(len(pairs), m.dtype)])) for m in measures),
            ]
            yield pa.RecordBatch.from_arrays(rows, names)

    parts = texts.mapInArrow(look_up, schema).join(terms.where(~frequent).select("term", *values), "term", "left")
    summed = [F.sum(F.col(f"sum_{v}") + F.col("freq") * F.coalesce(v, F.lit(unknown[v]))).alias(v) for v in values]
    return parts.groupBy("doc_id").agg(*(F.sum(n).alias(n) for n in own), *summed)
