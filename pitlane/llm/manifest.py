"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs.

The rows of a tree are numbered and cut into blocks of ``FANOUT ** levels``. Each block hashes
its own subtree. Then blocks meet in groups of ``FANOUT`` and swap the digests of their subtrees;
each hashes the digest above by itself, so that after the last exchange every block holds the root
and its proof up to it, and nothing is sent back down. A task never holds more than one block or group.

A proof has a step for each level: the digests before and after one's own in its run. A step
without either hashes the digest alone.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.runtime import materialize, parallelism, ship_library

FANOUT = 8
LEVELS = 3
PROOF = "array<struct<before:string,after:string>>"


def leaf(*columns: str | Column) -> Column:
    """SHA-256 of a row's values: ``-`` for null, otherwise the length in bytes, a colon and the value as text."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def folded(own: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, own, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's level up, each level from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def numbered(rows: DataFrame, order: list[str], block: int) -> DataFrame:
    """Add ``place``, counted from 0 within each ``tree`` by ``order``, ``size``, the number of rows in it, and ``block``.

    Rows are dealt by ranges and counted range by range, so a tree with most of the rows is
    spread over all tasks. Rows that are equal in ``order`` fall into ranges too.
    """
    keys = ["tree", *order, "_tie"]
    stored = materialize(rows.withColumn("_tie", F.monotonically_increasing_id()), "leaves")
    dealt = (stored.repartitionByRange(parallelism(rows.sparkSession), *keys).sortWithinPartitions(*keys)
             .withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()))
    dealt = materialize(dealt.drop("_tie"), "sorted-leaves")
    counts = dealt.groupBy("tree", "_part").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("tree", "_part", "_first", before.alias("_before"), F.sum("_n").over(tree).alias("size"))
    return (dealt.join(counts, ["tree", "_part"]).withColumn("place", F.col("_before") + F.col("_at") - F.col("_first"))
            .withColumn("block", F.floor(F.col("place") / block)).drop("_part", "_at", "_first", "_before"))


def _climb(digests: list[str], size: int, levels: int) -> list[list[str]]:
    """A block's digests level by level: up to its tree's root, or ``levels`` up if the tree has more blocks."""
    found = [digests]
    while len(found) <= levels and (size > FANOUT ** levels or len(found[-1]) > 1):
        below = found[-1]
        found.append([hashlib.sha256("".join(below[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return found


def _block_roots(leaves: DataFrame, levels: int) -> DataFrame:
    """The root of each block's subtree."""
    def top(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        node = _climb(rows.sort_values("place")["leaf"].tolist(), first["size"], levels)[-1][0]
        return pd.DataFrame({"tree": [first["tree"]], "block": [first["block"]], "size": [first["size"]], "node": [node]})

    return leaves.select("tree", "block", "size", "place", "leaf").groupBy("tree", "block").applyInPandas(
        top, "tree string, block long, size long, node string")


def _exchange(blocks: DataFrame, round: int, block: int) -> DataFrame:
    """One round: the blocks of ``FANOUT`` neighbouring subtrees swap digests, and each hashes the one above.

    Blocks that lie alike in their subtrees meet. The last subtree of a tree may have fewer
    blocks than the others, so its blocks also serve those places that it lacks.
    """
    span = FANOUT ** round
    count = F.ceil(F.col("size") / block)
    subtree, inside = F.floor(F.col("block") / span), F.col("block") % span
    present = F.least(F.lit(span), count - subtree * span)
    group, last = F.floor(subtree / FANOUT), F.floor((count - 1) / span)
    # a run of its own needs nothing from others; a last subtree beside full ones serves all their places
    reach = F.when((subtree == last) & (subtree % FANOUT > 0), F.lit(span - 1)).otherwise(inside)
    sent = blocks.withColumn("_to", F.explode(F.sequence(inside, reach, present)))
    own = F.when(F.col("_to") == inside, F.struct("block", "size", "proof"))
    met = sent.groupBy("tree", group.alias("_group"), "_to").agg(
        F.array_sort(F.collect_list(F.struct(subtree.alias("subtree"), "node"))).alias("_run"), F.collect_list(own).alias("_own"))
    joined = lambda part: F.array_join(F.transform(part, lambda s: s["node"]), "")
    member = met.select("tree", "_run", F.explode("_own").alias("_own")).select("tree", "_own.*", "_run")
    before = joined(F.filter("_run", lambda s: s["subtree"] < subtree))
    after = joined(F.filter("_run", lambda s: s["subtree"] > subtree))
    return member.select("tree", "block", "size", F.sha2(joined(F.col("_run")), 256).alias("node"),
                         F.concat("proof", F.array(F.struct(before.alias("before"), after.alias("after")))).alias("proof"))


def _roots(leaves: DataFrame, levels: int) -> DataFrame:
    """Per block: ``node``, the root of its tree, and ``proof`` from the block's own root up to it."""
    blocks = materialize(_block_roots(leaves, levels).withColumn("proof", F.array().cast(PROOF)), "block-roots")
    most, round = blocks.agg(F.max("size")).first()[0] or 0, 0
    while FANOUT ** (levels + round) < most:
        wide = F.col("size") > FANOUT ** (levels + round)
        blocks = blocks.where(~wide).unionByName(_exchange(blocks.where(wide), round, FANOUT ** levels))
        round += 1
    return materialize(blocks, "tree-roots")


def _with_proofs(leaves: DataFrame, blocks: DataFrame, levels: int) -> DataFrame:
    """Add ``proof`` to each leaf: the way to its block's root, then the block's own."""
    schema = leaves.select("*", F.lit(None).cast(PROOF).alias("proof")).schema

    def prove(rows: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place", ignore_index=True)
        upper = list(block["proof"].iloc[0])
        below = _climb(rows["leaf"].tolist(), rows["size"].iloc[0], levels)[:-1]
        proofs = []
        for i in range(len(rows)):
            steps, at = [], i
            for level in below:
                run = at // FANOUT * FANOUT
                steps.append({"before": "".join(level[run:at]), "after": "".join(level[at + 1:run + FANOUT])})
                at //= FANOUT
            proofs.append(steps + upper)
        return rows.assign(proof=proofs)

    return leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInPandas(prove, schema)


def manifest(rows: DataFrame, tree: str, order: list[str], levels: int = LEVELS) -> DataFrame:
    """Add to rows with a ``leaf`` digest: ``subroot`` of their tree, ``root`` of all trees, and the ``proof`` up to it.

    Rows with an equal value of ``tree`` (a string column; null counts as a value, and comes
    first) form a tree, ordered by ``order`` with nulls first; the trees' roots, ordered by that
    value, form the tree above them. Equal rows stand side by side. An empty table has no rows.
    A block holds ``FANOUT ** levels`` rows. The columns tree, place, size, block, proof, subroot and root are replaced.
    """
    ship_library(rows.sparkSession)
    named = rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col(tree)), F.lit("")))
    leaves = numbered(named, [*order, "leaf"], FANOUT ** levels)
    lower = _roots(leaves, levels)
    subroots = lower.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("node").alias("leaf"))
    trees = numbered(subroots, ["of"], FANOUT ** levels)
    upper = _roots(trees, levels)
    above = materialize(_with_proofs(trees, upper, levels).select(F.col("of").alias("tree"), F.col("leaf").alias("subroot"), F.col("proof").alias("_up")),
                        "tree-proofs")
    root = upper.agg(F.first("node")).first()[0]
    blocks = lower.join(above, "tree").select("tree", "block", F.concat("proof", "_up").alias("proof"))
    proven = _with_proofs(leaves, blocks, levels).join(above.select("tree", "subroot"), "tree")
    return proven.withColumn("root", F.lit(root).cast("string")).drop("tree", "place", "size", "block")
