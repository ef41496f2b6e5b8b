"""Permutation importance over a distributed table: how much worse a model gets when one feature is shuffled.

Rows stand in a random but repeatable order. A shuffle hands every value on by some number of places, so
it is a join of the table with itself on the place, and every shuffle gives each value to exactly one row.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_AT_ONCE = 100_000


def with_place(rows: DataFrame, key: str, seed: int) -> DataFrame:
    """Add ``place``: 0.. over all rows, in the order of a hash of ``key``.

    Rows are numbered within buckets of about ``ROWS_AT_ONCE``; only the buckets' sizes are added up in one task.
    """
    code = F.xxhash64(F.lit(seed), F.col(key))
    buckets = rows.count() // ROWS_AT_ONCE + 1
    dealt = rows.withColumns({"_code": code, "_bucket": F.pmod(code, F.lit(buckets))})
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("_bucket").count().select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy("_code", *rows.columns))
    return (dealt.withColumn("_within", within).join(starts, "_bucket")
            .withColumn("place", F.col("_start") + F.col("_within") - 1).drop("_code", "_bucket", "_within", "_start"))


def shifts(rows: int, repeats: int, seed: int) -> list[int]:
    """By how many places each shuffle hands values on: all different while there are enough rows."""
    r = random.Random(seed)
    if rows > repeats:
        return r.sample(range(1, rows), repeats)
    return [r.randrange(rows) for _ in range(repeats)] if rows else []


def shuffled_copies(placed: DataFrame, features: list[str], by: list[int], rows: int) -> DataFrame:
    """Every row once as it is (``feature`` is null), and for each shift once per feature with that feature's value handed on."""
    own = [F.col(f) for f in features]
    given = placed.select(F.col("place").alias("_from"), F.struct(*own).alias("_given"))
    moved = placed.withColumn("_by", F.explode(F.array(*[F.lit(b).cast("long") for b in by]))).withColumn(
        "_from", F.pmod(F.col("place") + F.col("_by"), F.lit(rows))).join(given, "_from")
    each = F.array(*[F.struct(F.lit(f).alias("feature"), *[F.col(f"_given.{g}").alias(g) if g == f else F.col(g) for g in features])
                     for f in features])
    rest = [c for c in placed.columns if c not in features]
    return moved.select(*rest, F.inline(each)).unionByName(placed.withColumn("feature", F.lit(None).cast("string")))


def permutation_importance(rows: DataFrame, features: list[str], label: str, score: Callable[[DataFrame], DataFrame],
                           learners: list[str], key: str = "entry_id", repeats: int = 10, seed: int = 34) -> DataFrame:
    """``learner, feature, r2, importance``: R² on ``rows``, and its mean loss when the feature is shuffled.

    ``score`` adds a column of predictions named after each of ``learners``. All learners see the same
    shuffles. Both figures are null if all labels are equal; an empty table gives no rows.
    """
    rows = rows.select(key, label, *features)
    n = rows.count()
    if not n:
        return rows.sparkSession.createDataFrame([], "learner string, feature string, r2 double, importance double")
    copies = score(shuffled_copies(with_place(rows, key, seed), features, shifts(n, repeats, seed), n))
    error = lambda learner: F.col(label) - F.col(learner)
    spread = F.when(F.min(label) < F.max(label), F.var_pop(label)).alias("_spread")  # the same labels in every group
    sums = copies.groupBy("feature").agg(spread, *[F.avg(error(m) * error(m)).alias(m) for m in learners])
    r2 = sums.unpivot(["feature", "_spread"], learners, "learner", "_mse").withColumn("_r2", 1 - F.col("_mse") / F.col("_spread"))
    plain = F.max(F.when(F.col("feature").isNull(), F.col("_r2"))).over(Window.partitionBy("learner"))
    return r2.withColumn("r2", plain).where("feature IS NOT NULL").select(
        "learner", "feature", "r2", (F.col("r2") - F.col("_r2")).alias("importance"))
