"""Seeded per-race train/test split and per-race standardization from training rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_train_test(rows: DataFrame, by: str = "race_id", key: str = "entry_id",
                     test_size: float = 0.2, seed: int = 34) -> DataFrame:
    """Mark exactly ``ceil(test_size * n)`` rows per group as test.

    Rows are ordered by an MD5 of the seed and the row key, so the choice depends only
    on ``seed`` and the keys, never on row order or partitioning. The share is applied
    in decimal arithmetic, so 15 rows at 0.2 give 3 test rows, not 4.
    """
    order = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))
    w_rank = Window.partitionBy(by).orderBy(order, F.col(key))
    w_all = Window.partitionBy(by)
    share = F.lit(Decimal(str(test_size)))
    return (rows.withColumn("race_rows", F.count(F.lit(1)).over(w_all))
            .withColumn("race_test_rows", F.ceil(F.col("race_rows") * share).cast("bigint"))
            .withColumn("is_test", F.row_number().over(w_rank) <= F.col("race_test_rows")))


def standardize(rows: DataFrame, cols: dict[str, str], by: str = "race_id",
                train_flag: str = "is_test") -> DataFrame:
    """Z-score each column per group from training rows (population deviation); 0 when constant.

    ``cols`` maps input column to output name. Statistics are a grouped aggregate joined
    back, so only one row per group travels.
    """
    train = rows.where(~F.col(train_flag))
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"_mu_{c}"), F.stddev_pop(c).alias(f"_sd_{c}")]
    stats = train.groupBy(by).agg(*aggs)
    out = rows.join(stats, by, "left")
    for c, name in cols.items():
        mu, sd = F.col(f"_mu_{c}"), F.col(f"_sd_{c}")
        out = out.withColumn(name, F.when(sd > 0, (F.col(c) - mu) / sd).when(sd == 0, F.lit(0.0)))
    return out.drop(*[f"_mu_{c}" for c in cols], *[f"_sd_{c}" for c in cols])
