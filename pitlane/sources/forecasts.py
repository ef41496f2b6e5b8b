"""Stored weather-service replies flattened to forecast steps.

Only the payload table is parsed; a reply that is not valid JSON, or has no
``list`` array, goes to a quarantine frame with its ``payload_id`` and reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STEP = T.StructType([
    T.StructField("dt_txt", T.StringType()),
    T.StructField("pop", T.DoubleType()),
    T.StructField("main", T.StructType([T.StructField("temp", T.DoubleType())])),
])
REPLY = T.StructType([T.StructField("list", T.ArrayType(STEP))])


def _parsed(payloads: DataFrame) -> DataFrame:
    return payloads.withColumns({
        "_keys": F.json_object_keys("payload"),
        "_reply": F.from_json("payload", REPLY),
    })


def parse_forecasts(payloads: DataFrame) -> DataFrame:
    """One row per forecast step: ``payload_id, race_id, fetched_at, pos, forecast_ts, pop, temp_c``.

    ``pos`` is the 0-based list position, so repeated steps stay distinct. Missing keys
    give nulls; no defaults are applied here.
    """
    good = _parsed(payloads).where(F.col("_keys").isNotNull() & F.col("_reply.list").isNotNull())
    steps = good.select("payload_id", "race_id", "fetched_at",
                        F.posexplode("_reply.list").alias("pos", "step"))
    return steps.select("payload_id", "race_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
                        F.col("step.dt_txt").try_cast("timestamp_ntz").alias("forecast_ts"),
                        F.col("step.pop").alias("pop"), F.col("step.main.temp").alias("temp_c"))


def quarantined_payloads(payloads: DataFrame) -> DataFrame:
    """Replies that yield no steps because they do not parse or lack a ``list`` array."""
    p = _parsed(payloads)
    reason = (F.when(F.col("_keys").isNull(), F.lit("invalid_json"))
              .when(F.col("_reply.list").isNull(), F.lit("no_list")))
    return (p.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("payload_id", "race_id", "fetched_at", "reason"))
