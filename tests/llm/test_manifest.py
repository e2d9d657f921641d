from __future__ import annotations

import hashlib
import zlib
from itertools import groupby

import pytest
from conftest import as_bag, rows_of

from tessera.llm import manifest

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, tree string, path string, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def grown(nodes):
    """The root of ``nodes`` and, for each, its siblings (left, right) level by level."""
    paths, under = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        above, covered = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for k in range(len(run)):
                for i in under[start + k]:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(sha("".join(run)))
            covered.append(sum(under[start : start + 8], []))
        nodes, under = above, covered
    return nodes[0], paths


def expected(rows):
    rows = sorted(rows, key=lambda r: (r["lang"] is not None, (r["lang"] or "").encode(), r["doc_id"]))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r["lang"])]
    trees = [grown([leaf(r) for r in g]) for g in groups]
    root, tops = grown([subroot for subroot, _ in trees])
    for group, (subroot, paths), top in zip(groups, trees, tops, strict=True):
        for row, path in zip(group, paths, strict=True):
            text = row["text"]
            if text is not None and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            own = leaf(row | {"text": text})
            for left, right in path + top:
                own = sha(left + own + right)
            yield row["doc_id"], leaf(row), subroot, root, sha("".join(a + b for a, b in path + top)), own, own == root


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1}, {"en": 9, "de": 65, "Ü": 2, None: 7}, {f"l{k}": k % 3 + 1 for k in range(70)}])
def test_proofs_equal_a_tree_built_in_memory(spark, tmp_path, sizes):
    texts = [None, "", "Plain Words", "lower", "É Ünder", "A" * 70_000]
    rows, doc_id = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            doc_id += 7
            rows.append({"doc_id": doc_id * 31 % 10_007, "text": texts[doc_id % 6], "lang": lang, "source": None if doc_id % 5 else "s", "n_chars": doc_id, "tree": "x", "path": "y", "root": "z"})
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    got = manifest.run_manifest(spark, str(tmp_path))
    assert as_bag(rows_of(got)) == as_bag(list(expected(rows)))


def test_empty_table_repeated_rows_and_missing_ids(spark):
    def proven(rows):
        docs = spark.createDataFrame([(i, t, "en", "s", 1, "x", "y", "z") for i, t in rows], COLUMNS)
        return manifest.proofs(docs.withColumn("leaf", manifest.leaf_digest())).withColumn("back", manifest.folded("leaf"))

    assert proven([]).count() == 0
    got = proven([(None, "a"), (1, "a"), (1, "a"), (1, None), (None, None)])
    assert got.where("back = root AND tree = 'x'").count() == 5


def test_whole_table(spark, data_root):
    docs = [r.asDict() for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()]
    assert as_bag(rows_of(manifest.run_manifest(spark, f"{data_root}/sf0.01"))) == as_bag(list(expected(docs)))
