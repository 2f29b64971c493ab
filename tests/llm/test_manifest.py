"""The manifest against a plain version that builds the whole tree in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from staylens.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root of the nodes and each one's siblings."""
    paths, places = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        paths = [p + "".join(runs[at // 16][:at % 16] + runs[at // 16][at % 16 + 1:]) for p, at in zip(paths, places)]
        nodes, places = [sha("".join(r)) for r in runs], [at // 16 for at in places]
    return nodes[0], paths


def plain(rows):
    """(leaf, subroot, root, siblings) of each row."""
    by_source = {}
    for r in rows:
        values = [r.doc_id, r.source, r.lang, r.n_chars, r.text]
        leaf = sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
        by_source.setdefault((r.source is not None, (r.source or "").encode()), []).append((r.doc_id is not None, r.doc_id or 0, leaf))
    groups = [sorted(by_source[s]) for s in sorted(by_source)]
    trees = [tree([leaf for *_, leaf in g]) for g in groups]
    root, tops = tree([subroot for subroot, _ in trees])
    return [(leaf, subroot, root, path + top) for g, (subroot, paths), top in zip(groups, trees, tops) for (*_, leaf), path in zip(g, paths)]


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up sources of 1 to 5,000 documents, with nulls and repeated rows."""
    sizes = {None: 3, "": 1, "a": 16, "B": 17, "é": 256, "😀": 257, "￿": 2, "hot": 5000} | {f"s{i}": 1 + i % 3 for i in range(300)}
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += 1
            rows.append((i * 7919 % 100_003, source, "en" if i % 3 else None, i, f"Text É {i}" if i % 5 else None, "x"))
    rows += [rows[20]] * 3 + [(None, "a", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string, path string")


def proved(docs):
    leaves = docs.select("doc_id", "source", manifest.digest([F.col(c) for c in manifest.COLUMNS]).alias("leaf"))
    return manifest.prove(leaves)


def test_manifest_equals_plain_version(documents):
    found = proved(documents).select("leaf", "subroot", "root", manifest.siblings(F.col("path"))).collect()
    assert sorted(map(tuple, found)) == sorted(plain(documents.collect()))


def test_a_changed_document_does_not_reach_the_root(documents):
    changed = F.when(F.col("doc_id") % 2 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    rows = proved(documents).select("doc_id", (manifest.fold(changed, F.col("path")) == F.col("root")).alias("same")).collect()
    assert all(r.same == (r.doc_id is None or r.doc_id % 2 == 1) for r in rows)


def test_small_manifests(documents):
    assert proved(documents.limit(0)).count() == 0
    one = proved(documents.where("source = ''")).first()
    assert one.leaf == one.subroot == one.root and one.path == []
