"""Token counts of documents without building their token ids.

A subword tokenizer treats equal pre-tokens alike, so each distinct pre-token
is tokenized once and its piece count is joined to the documents that use it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm._text import id_and_text, saved, split_before_spaces
from tessera.llm.terms import count_terms, sum_over_terms


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenized_once(terms: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens that the pre-token ``term`` takes inside a text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        # A line end never merges with a neighbour, and keeps the model from
        # adding its own leading space to the pre-token.
        lead = len(model.encode("\n"))
        for batch in batches:
            texts = [f"\n {term}" for term in batch["term"].to_pylist()]
            counts = [float(len(ids) - lead) for ids in model.encode(texts, num_threads=1)]
            yield pa.RecordBatch.from_arrays([batch["term"], batch["uses"], pa.array(counts, pa.float64())], ["term", "uses", "n_tokens"])

    return terms.mapInArrow(encode, "term string, uses long, n_tokens double")


def token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``model_file`` is a sentencepiece model with BPE pieces whose spaces stand
    only at the front. A null text counts as empty; an empty text has no
    tokens. Rows that share a ``doc_id``, null included, are summed as parts
    of one document. Columns beside ``doc_id`` and ``text`` are ignored.
    """
    texts = id_and_text(docs)
    terms = saved(tokenized_once(count_terms(texts, split_before_spaces), model_file), "pre-tokens")
    # An empty text still has one, empty, pre-token: the space put before it.
    blank = F.when(F.col("n_bytes") == 0, 0).otherwise(F.col("n_tokens"))

    def measure(batch, words):
        return [pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype("int64")]

    counts = sum_over_terms(texts, split_before_spaces, terms, {"n_tokens": 0.0}, {"n_bytes": "long"}, measure)
    return counts.select("doc_id", "n_bytes", blank.cast("long").alias("n_tokens"))


def run_token_counts(spark: SparkSession, sf_dir: str, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """Token counts of the ``documents`` table, flagging those over ``limit`` tokens."""
    counts = token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_file or default_model())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
