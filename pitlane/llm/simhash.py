"""Near-duplicate documents by SimHash fingerprints, linked in a self-join of binary tries.

Two fingerprints within ``k`` bits, cut into ``k + 1`` blocks, can be turned so that the
first block is equal and the first ``j`` blocks differ in fewer than ``j`` bits (Raney's cycle
lemma). So ``k + 1`` tries, one for each turn, find every link though each prunes early: the
error budget of a node pair is nothing in the first block and grows by one with each block.
A trie is cut below its first block into subtrees, which tasks traverse on their own.

Equal fingerprints are one entry, and a traversal returns each entry's link to the
smallest entry it reaches, never all pairs of a group, so large groups of copies cost as many
rows as they have different fingerprints.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.components import connected_components
from pitlane.llm.texts import read
from pitlane.runtime import materialize, parallelism, ship_library

BITS = 64
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SHINGLES_AT_ONCE = 100_000
SUBTREE = 20_000
NODE_PAIRS = 500_000


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """Bits that are set in over half of the XXH64 hashes of a text's word shingles.

    Letters A-Z count as lower-case. Repeated shingles count each time; fewer words than a
    shingle count as one; no words (null too) give zero.
    """
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return 0
    joined = " ".join(words).encode()
    ends = np.cumsum([len(w.encode()) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1].tolist()
    last = ends[min(shingle, len(words)) - 1:].tolist()
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(last), SHINGLES_AT_ONCE):
        part = zip(starts[i:], last[i:i + SHINGLES_AT_ONCE], strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in part], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(last), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 4, into: str = "fingerprint") -> DataFrame:
    """Add the 64-bit fingerprint of each whole text, as a long with the same bits."""
    ship_library(docs.sparkSession)

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(into, prints(F.col(text)))


def block_widths(distance: int) -> list[int]:
    """Widths of the ``distance + 1`` blocks of a fingerprint, the wider ones first."""
    return [len(part) for part in np.array_split(np.arange(BITS), distance + 1)]


def trie_links(tree: np.ndarray, key: np.ndarray, shared: int, widths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of sorted ``key`` entries of one ``tree`` that differ in at most ``len(widths) - 1`` bits.

    A node is a range of entries with a common prefix. Pairs of nodes go down together, one
    bit at a time, with the bits that they differ in so far; a pair over its budget is
    dropped, and two single entries are compared at once. Work waits on a stack in slices, so
    memory is bounded by the slice, not by the number of pairs.
    """
    budget = np.repeat(np.arange(len(widths)), sorted(widths))  # a turn may start with a narrow block
    start = np.flatnonzero(np.r_[True, (tree[1:] != tree[:-1]) | (key[1:] >> np.uint64(BITS - shared)
                                                                   != key[:-1] >> np.uint64(BITS - shared))])
    end = np.r_[start[1:], len(key)]
    zero = np.zeros(len(start), np.int64)
    stack = [(shared, np.stack([start, end, start, end, zero]))]
    left, right = [], []
    ones = {}
    while stack:
        depth, nodes = stack.pop()
        if nodes.shape[1] > NODE_PAIRS:
            half = nodes.shape[1] // 2
            stack += [(depth, nodes[:, half:]), (depth, nodes[:, :half])]
            continue
        a0, a1, b0, b1, differ = nodes
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1) | (depth == BITS)
        a, b = a0[leaf], b0[leaf]
        near = (np.bitwise_count(key[a] ^ key[b]) < len(widths)) & (a != b)
        left.append(a[near])
        right.append(b[near])
        if leaf.all():
            continue
        a0, a1, b0, b1, differ = nodes[:, ~leaf]
        if depth not in ones:
            ones[depth] = np.r_[0, np.cumsum(key >> np.uint64(BITS - 1 - depth) & np.uint64(1)).astype(np.int64)]
        count = ones[depth]
        a = a1 - (count[a1] - count[a0])
        b = b1 - (count[b1] - count[b0])
        same = a0 == b0
        children = np.concatenate([
            np.stack([a0, a, b0, b, differ]),
            np.stack([a, a1, b, b1, differ]),
            np.stack([a0, a, b, b1, differ + 1]),
            np.stack([a, a1, b0, b, differ + 1])[:, ~same]], axis=1)
        full = (children[1] > children[0]) & (children[3] > children[2]) & (children[4] <= budget[depth])
        stack.append((depth + 1, children[:, full]))
    return np.concatenate(left), np.concatenate(right)


def smallest_reached(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` entries, the smallest entry connected with it by the links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def fingerprint_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints of the column ``fingerprint`` within ``distance`` bits.

    Subtrees with more than ``SUBTREE`` entries are dealt out as pairs of parts, so that many
    tasks share the comparison within one dense group.
    """
    ship_library(prints.sparkSession)
    widths = block_widths(distance)
    value = F.col("fingerprint")
    turns = []
    for turn in range(distance + 1):
        by = sum(widths[:turn])
        key = F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, BITS - by)) if by else value
        turns.append(F.struct(F.lit(turn).alias("turn"), key.alias("key")))
    # the blocks of a turned fingerprint start at its turn, so the narrowest width is common to all
    shared = min(widths)
    entries = (prints.select("fingerprint", F.inline(F.array(*turns)))
               .withColumn("top", F.shiftrightunsigned("key", BITS - shared)))
    # at most (distance + 1) * 2 ** shared rows: 20,480 for 4 bits
    sizes = entries.groupBy("turn", "top").agg(F.ceil(F.count("*") / SUBTREE).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.struct(F.least(part, other).alias("p"), F.greatest(part, other).alias("q")))
    dealt = (entries.join(F.broadcast(sizes), ["turn", "top"])
             .select("fingerprint", "turn", "top", "key", F.inline(cells))
             .withColumn("tree", F.xxhash64("turn", "top", "p", "q")))

    def traverse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < 4 * SUBTREE:
                continue
            rows = pd.concat(held, ignore_index=True)
            whole = rows["tree"].to_numpy() != rows["tree"].iloc[-1]
            yield _links(rows[whole], shared, widths)
            held = [rows[~whole]]
        if held:
            yield _links(pd.concat(held, ignore_index=True), shared, widths)

    return (dealt.select("tree", "turn", "fingerprint", "key")
            .repartition(parallelism(prints.sparkSession), "tree").sortWithinPartitions("tree").mapInPandas(traverse, "a long, b long"))


def _links(rows: pd.DataFrame, shared: int, widths: list[int]) -> pd.DataFrame:
    """Each entry's link to the smallest entry that its subtree connects it with."""
    tree, key = rows["tree"].to_numpy(), rows["key"].to_numpy().view(np.uint64)
    order = np.lexsort((key, tree))
    prints = rows["fingerprint"].to_numpy()[order]
    root = smallest_reached(len(rows), *trie_links(tree[order], key[order], shared, widths))
    moved = root != np.arange(len(rows))
    return pd.DataFrame({"a": prints[moved], "b": prints[root[moved]]})


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """Per document: ``key``, ``fingerprint`` (hex) and ``component_id``, the smallest key it is linked to.

    Documents are linked when their fingerprints differ in at most ``distance`` bits, and
    links chain. A document alike to no other is its own component. Null and empty texts share
    the fingerprint zero. Repeated keys give repeated rows; an empty table gives no rows.
    """
    prints = materialize(with_fingerprint(docs.select(F.col(key).alias("key"), F.col(text).alias("text")),
                                          shingle=shingle).select("key", "fingerprint"), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    component = connected_components(fingerprint_links(first.select("fingerprint"), distance))
    # the smallest fingerprint names a component; its smallest key is what the caller gets
    member = first.join(component.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    member = materialize(member, "fingerprint-groups")
    least = member.groupBy("component").agg(F.min("first").alias("component_id"))
    names = member.join(least, "component").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document: 4-word shingles, at most 4 bits apart."""
    return near_duplicates(read(spark, root, "documents"), shingle=4, distance=4)
