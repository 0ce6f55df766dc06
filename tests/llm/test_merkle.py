"""Manifests and proofs against a direct construction of the same trees."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from furrow.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and what lies beside each leaf's path, from the leaf up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 3 * 3
            beside[i] += [x for j, x in enumerate(nodes[run : run + 3], run) if j != place]
            at[i] = place // 3
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def expected(rows: list[tuple]) -> list[tuple]:
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([x[2] for x in sorted(sources[name])]) for name in names]
    root, above = tree([t[0] for t in trees])
    return sorted(
        (x[1] if x[0] else -1, x[2], subroot, root, digest(*beside, *up))
        for name, (subroot, paths), up in zip(names, trees, above)
        for x, beside in zip(sorted(sources[name]), paths)
    )


@pytest.mark.parametrize("size", [1, 2, 3, 10, 2500])
def test_proofs_equal_a_direct_construction(spark, size):
    rng = random.Random(size)
    # A third of all rows in one source, sources of one row, nulls, and repeated ids and rows.
    rows = [(rng.randint(0, 4 * size), rng.choice(["hot", "a", "é", "Z", f"s{i}"]), "en", i, f"text {i}\n" * (i % 3)) for i in range(size)]
    if size > 3:
        rows += [(None, None, None, None, None), (None, "a", "en", 1, ""), rows[0], (rows[1][0], rows[1][1], "fr", None, "x" * 100_000)]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA)
    made = merkle.manifest(docs)
    proofs = made.proofs()
    found = proofs.select(F.coalesce("doc_id", F.lit(-1)), "leaf", "subroot", "root", merkle.path_digest(), merkle.folded("leaf")).collect()
    assert sorted(tuple(r)[:5] for r in found) == expected(rows)
    assert all(r[5] == r["root"] for r in found)
    for r in made.records().limit(50).collect():
        assert r.digest == digest(*r.children)


def test_changed_documents_do_not_fit_their_proofs(spark):
    docs = spark.createDataFrame([(i, "a", "en", 3, f"t{i}", None) for i in range(30)], SCHEMA)
    changed = F.when(F.col("doc_id") == 7, F.lit("t8")).otherwise(F.col("text"))
    proofs = merkle.manifest(docs.withColumn("now", merkle.leaf_digest(*merkle.FIELDS[:-1], changed)), "now").proofs()
    assert [r.doc_id for r in proofs.where(merkle.folded("now") != F.col("root")).collect()] == [7]


def test_no_documents_give_no_proofs(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).proofs().count() == 0
