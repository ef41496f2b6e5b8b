"""The Merkle manifest against a plain tree, with blocks so small that several exchanges are needed."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from pitlane.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a tree with fanout 8, and each leaf's siblings on the way up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            siblings[i] += [nodes[j] for j in range(p // 8 * 8, min(p // 8 * 8 + 8, len(nodes))) if j != p]
            at[i] = p // 8
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], siblings


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, "b": 9}, {None: 3, "a": 577, "b": 64, "": 1, "é": 130}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(i, kind, f"{kind}{i}", "clash") for kind, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "id long, kind string, text string, _size string").repartition(5)
    leaves = table.withColumn("leaf", manifest.leaf("id", "text"))
    found = manifest.manifest(leaves, "kind", ["id"], levels=1).withColumn("digest", manifest.proof_digest(F.col("proof"))).withColumn(
        "folded", manifest.folded(F.col("leaf"), F.col("proof")))
    value = lambda v: f"{len(str(v).encode())}:{v}"
    trees = {kind: plain_tree([sha(value(i) + value(f"{kind}{i}")) for i in range(n)]) for kind, n in sizes.items()}
    order = sorted(sizes, key=lambda kind: (kind is not None, (kind or "").encode()))
    root, above = plain_tree([trees[kind][0] for kind in order])
    expected = {(kind, i): (trees[kind][0], root, sha("".join(own + up)), root)
                for kind, up in zip(order, above, strict=True) for i, own in enumerate(trees[kind][1])}
    assert {(r.kind, r.id): (r.subroot, r.root, r.digest, r.folded) for r in found.collect()} == expected


def test_odd_rows(spark):
    # repeated rows, null keys and null values
    rows = [(1, None)] * 40 + [(None, "x")] * 3 + [(None, None)]
    table = spark.createDataFrame(rows, "id long, text string")
    leaves = table.select("*", F.lit(None).cast("string").alias("kind"), manifest.leaf("id", "text").alias("leaf"))
    found = manifest.manifest(leaves, "kind", ["id"], levels=1)
    assert found.count() == 44 and found.where(manifest.folded(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 44
    assert found.where(manifest.folded(F.lit("other"), F.col("proof")) == F.col("root")).count() == 0
    assert manifest.manifest(leaves.limit(0), "kind", ["id"]).count() == 0
