"""Mix sources to target weights: whole blocks of documents, dealt to output shards by exact quotas.

A hash cuts each source into blocks. Its target says how many passes over the blocks the mix
takes; the last pass ends inside one block, at the document nearest to the target. A splitting
tree deals the taken blocks to shards: each node gives its left half of the shards a
multivariate hypergeometric draw from its sources' counts, so every shard gets its exact
number of blocks, in shares as random as if all blocks were shuffled together. Blocks are
disjoint, and each shard is shuffled by itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm.texts import read
from pitlane.runtime import materialize, ship_library

BLOCKS = 256
SOURCE_GROUPS = 64


def split_quotas(counts: np.ndarray, capacities: np.ndarray, seed: list[int]) -> np.ndarray:
    """Deal ``counts[source]`` blocks to shards that hold ``capacities[shard]``, all of them: ``[shard, source]``."""
    if len(capacities) == 1:
        return counts[None]
    half = len(capacities) // 2
    draw = np.random.default_rng(seed).multivariate_hypergeometric(counts, int(capacities[:half].sum()), method="marginals")
    return np.concatenate([split_quotas(draw, capacities[:half], [*seed, 0]),
                           split_quotas(counts - draw, capacities[half:], [*seed, 1])])


def target_sizes(sources: DataFrame, ratio: float, most: float) -> DataFrame:
    """Add ``target``: a share by ``weight`` of ``ratio`` times all sizes, at most ``most`` times a source's ``size``.

    What a source can't take goes to the others by weight, until none is above its limit.
    """
    limit = most * F.col("size")
    total = ratio * (sources.agg(F.sum("size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        over = F.col("weight") * level > limit
        n, taken, weight = sources.agg(F.count_if(over), F.coalesce(F.sum(F.when(over, limit)), F.lit(0.0)),
                                       F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0))).first()
        if n == full or not weight:
            return sources.withColumn("target", F.least(limit, F.col("weight") * level).cast("double"))
        full, level = n, (total - taken) / float(weight)


def _deal(units: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add ``shard`` to rows ``(source, unit)``, with units numbered from 0 within their source."""
    ship_library(units.sparkSession)
    sources = units.groupBy("source").agg(F.count("*").alias("n")).withColumn(
        "part", F.pmod(F.xxhash64("source"), F.lit(SOURCE_GROUPS)).cast("int"))
    # the tree starts with groups of sources, so the driver sees SOURCE_GROUPS numbers however many sources there are
    counts = np.zeros(SOURCE_GROUPS, np.int64)
    for part, n in sources.groupBy("part").agg(F.sum("n")).collect():
        counts[part] = n
    ends = counts.sum() * np.arange(1, shards + 1) // shards
    quotas = split_quotas(counts, np.diff(np.r_[0, ends]), [seed])

    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("source", na_position="last", ignore_index=True)
        part = int(rows["part"].iloc[0])
        own = split_quotas(rows["n"].to_numpy(), quotas[:, part], [seed, part])
        return pd.DataFrame({"source": rows["source"].repeat(rows["n"]).to_numpy(),
                             "unit": np.concatenate([np.arange(n) for n in rows["n"]]),
                             "shard": np.concatenate([np.repeat(np.arange(shards), q) for q in own.T])})

    dealt = sources.groupBy("part").applyInPandas(deal, "source string, unit long, shard int")
    return units.alias("u").join(dealt.alias("d"), F.col("u.source").eqNullSafe(F.col("d.source"))
                                 & (F.col("u.unit") == F.col("d.unit"))).select("u.*", "d.shard")


def mixing_plan(sizes: DataFrame, weights: DataFrame, ratio: float = 1.5, most: float = 2.0, shards: int = 16,
                seed: int = 7) -> DataFrame:
    """Per source and block: ``size`` and ``target`` of the source, and ``copies``, the shard of each copy taken.

    ``sizes`` has ``source``, ``size`` and ``place``, a document's hash from :func:`place`;
    ``weights`` has a row for each source. A copy with an ``until`` takes the block's documents up
    to that place only. A null source is a source like any other.
    """
    block = F.pmod("place", F.lit(BLOCKS)).alias("block")
    blocks = materialize(sizes.groupBy("source", block).agg(F.sum("size").alias("words")), "mix-blocks")
    sources = blocks.groupBy("source").agg(F.sum("words").alias("size")).alias("s").join(
        weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))).select("s.*", "w.weight")
    sources = materialize(target_sizes(materialize(sources, "mix-sources"), ratio, most), "mix-targets")
    upto = F.sum("words").over(Window.partitionBy("b.source").orderBy("block"))
    passes = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0)
    rest = F.col("target") - F.col("passes") * F.col("size")
    cut = (blocks.alias("b").join(sources.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source")))
           .select("b.*", "size", "target", upto.alias("upto"), passes.alias("passes"))
           .withColumn("rest", rest - (F.col("upto") - F.col("words")))
           .withColumn("whole", F.col("passes") + (F.col("rest") >= F.col("words")).cast("int")))
    cut = materialize(cut, "mix-cuts")
    # one block of each source is cut inside: documents stay while they bring the mix nearer to its target
    inside = cut.where("rest > 0 AND rest < words").select("source", "block", "rest")
    before = F.sum("size").over(Window.partitionBy("i.source").orderBy("place")) - F.col("size") / 2
    until = (sizes.withColumn("block", block).alias("d")
             .join(inside.alias("i"), F.col("d.source").eqNullSafe(F.col("i.source")) & (F.col("d.block") == F.col("i.block")))
             .select("i.*", "place", (before <= F.col("rest")).alias("near"))
             .where("near").groupBy("source", "block").agg(F.max("place").alias("until")))
    cut = cut.alias("c").join(until.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))
                              & (F.col("c.block") == F.col("t.block")), "left").select("c.*", "until")
    copies = F.when(F.col("until").isNull(), F.col("whole")).otherwise(F.col("whole") + 1).cast("int")
    units = (cut.where(copies > 0).select("source", "block", "whole", "until", F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
             .withColumn("unit", F.row_number().over(Window.partitionBy("source").orderBy("copy", "block")) - 1))
    dealt = _deal(materialize(units, "mix-units"), shards, seed)
    own = F.struct("shard", F.when(F.col("copy") > F.col("whole"), F.col("until")).alias("until"))
    dealt = dealt.groupBy("source", "block").agg(F.array_sort(F.collect_list(own)).alias("copies"))
    return materialize(cut.alias("c").join(dealt.alias("d"), F.col("c.source").eqNullSafe(F.col("d.source"))
                                           & (F.col("c.block") == F.col("d.block")), "left")
                       .select("c.source", "c.block", "size", "target", "copies"), "mix-plan")


def place(key: str, seed: int = 7) -> Column:
    """A document's place in its source's random order."""
    return F.xxhash64(F.col(key), F.lit(seed))


def with_copies(docs: DataFrame, plan: DataFrame, key: str = "doc_id", source: str = "source",
                into: str = "mix") -> DataFrame:
    """Add ``into``: the shard of each copy of a document that the mix takes, and its source's size and target.

    The plan is a small table, so documents don't move when it can be sent to all executors.
    """
    rows = docs.drop(into).select(F.struct("*").alias("row"), F.col(source).alias("of"), place(key).alias("place"))
    near = F.col("of").eqNullSafe(F.col("source")) & (F.pmod("place", F.lit(BLOCKS)) == F.col("block"))
    taken = F.filter(F.coalesce("copies", F.array()), lambda c: c["until"].isNull() | (F.col("place") <= c["until"]))
    return rows.join(plan, near, "left").select("row.*", F.struct(
        F.transform(taken, lambda c: c["shard"]).alias("shards"), F.col("size").alias("source_size"), "target").alias(into))


def mixed(docs: DataFrame, plan: DataFrame, key: str = "doc_id", shards: int = 16) -> DataFrame:
    """The mix itself: a row for each copy, dealt to its shard and shuffled there."""
    rows = with_copies(docs, plan, key).select("*", F.posexplode("mix.shards").alias("_copy", "_shard"))
    return (rows.repartition(shards, "_shard").sortWithinPartitions("_shard", F.xxhash64(F.col(key), "_copy", F.lit(11)))
            .drop("mix", "_copy", "_shard"))


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """A weight for each source: the given ones in turn, by code point with null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1).alias("weight"))


def document_plan(docs: DataFrame, shards: int = 16) -> tuple[DataFrame, DataFrame]:
    """Word counts of documents, and the plan of a mix of one and a half times all words."""
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size"), place("doc_id").alias("place")), "sizes")
    return sizes, mixing_plan(sizes, cycled_weights(sizes), shards=shards)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix takes from every document, with the size and target of its source."""
    sizes, plan = document_plan(read(spark, root, "documents"))
    taken = F.size("mix.shards") * F.col("size")
    return with_copies(sizes, plan).select("doc_id", "size", "mix.source_size", "mix.target", taken.cast("long").alias("taken"),
                                           "source", F.col("mix.shards").alias("shards"))
