"""Chat turns with tool calls, linked, checked, put in order and written as canonical JSON.

Calls and results meet in a join on conversation and identifier. A result stands after its
call, and a call after the result that it waits for, whatever order they were logged in.
Messages stay rows of their own and no conversation is gathered, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.runtime import materialize

CALL = ["conv_id", "call_id"]
#: JSON Schema types, and the types of parsed values that they admit.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
         "array": "ARRAY.*", "object": "OBJECT.*"}


def call_places(calls: DataFrame) -> DataFrame:
    """Add ``place``: the latest turn among a call and all calls that it waits for, one behind another.

    ``calls`` has ``turn`` and ``waits_for`` and is unique by conversation and identifier. Every pass
    doubles how far a call looks back, so a chain of n calls takes log n passes. Calls that wait
    for each other in a circle keep the latest turn found and ``in_circle``.
    """
    reach = materialize(calls.select(*CALL, F.col("turn").alias("place"), F.col("waits_for").alias("next"),
                                     F.lit(0).alias("behind")), "call-places")
    waiting = None
    while True:
        ahead = reach.select("conv_id", F.col("call_id").alias("next"), F.col("place").alias("ahead"),
                             F.col("next").alias("further"), F.col("behind").alias("more"))
        left = reach.where("next IS NOT NULL").count()
        if left in (0, waiting):
            return calls.join(reach.select(*CALL, "place", "behind", F.col("next").isNotNull().alias("in_circle")), CALL)
        waiting = left
        reach = materialize(reach.join(ahead, ["conv_id", "next"], "left").select(
            *CALL, F.greatest("place", "ahead").alias("place"), F.col("further").alias("next"),
            F.when(F.col("ahead").isNotNull(), F.col("behind") + F.col("more") + 1).otherwise(F.col("behind")).alias("behind")),
            "call-places")


def argument_faults(arguments: Column, parameters: Column) -> Column:
    """Names of parameters that are missing, of the wrong type, or not in the schema, sorted.

    ``arguments`` is a map of parsed values, ``parameters`` an array of ``name, type, required``.
    """
    def faulty(p: Column) -> Column:
        admitted = F.element_at(F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair]), p["type"])
        found = F.schema_of_variant(F.element_at(arguments, p["name"]))
        absent = ~F.map_contains_key(arguments, p["name"])
        return F.when(absent, p["required"]).otherwise(~F.coalesce(F.regexp_like(found, F.concat(F.lit("^("), admitted, F.lit(")$"))),
                                                                   F.lit(False)))

    wrong = F.transform(F.filter(parameters, faulty), lambda p: p["name"])
    unknown = F.array_except(F.map_keys(arguments), F.transform(parameters, lambda p: p["name"]))
    return F.array_sort(F.array_distinct(F.concat(wrong, unknown)))


def canonical(text: Column) -> Column:
    """JSON with sorted keys and no spaces; null if the text is no JSON."""
    return F.to_json(F.try_parse_json(text))


def format_turns(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Per turn: its sorting place, its ``status`` and ``message``, canonical JSON.

    ``turns`` has ``conv_id, turn, role, text`` and, for calls and results, ``call_id``; a call also has
    ``tool``, ``arguments`` (JSON) and perhaps ``waits_for``, the identifier of a call whose result
    it needs. ``tools`` has ``tool`` and ``parameters``, an array of ``name, type, required``.

    A conversation reads in the order of ``place, behind, kind, turn``. ``status`` is ``ok``, or for a call
    ``repeated`` (an earlier turn has its identifier), ``unknown_tool``, ``bad_json``, ``bad_arguments``,
    ``circular`` or ``unanswered``, and for a result ``no_call``. Every turn is kept, repeated rows too;
    null texts and roles are left out of the message.
    """
    columns = ["conv_id", "turn", "role", "text", "call_id", "tool", "arguments", "waits_for"]
    turns = turns.select(*columns)
    is_call, is_result = F.col("tool").isNotNull() & F.col("call_id").isNotNull(), F.col("tool").isNull() & F.col("call_id").isNotNull()
    first = turns.where(is_call).groupBy(*CALL).agg(F.min(F.struct("turn", "waits_for")).alias("own")).select(*CALL, "own.*")
    answered = turns.where(is_result).groupBy(*CALL).agg(F.count("*").alias("results"))
    placed = call_places(first).join(answered, CALL, "left").select(
        *CALL, F.col("turn").alias("call_turn"), "place", "behind", "in_circle", "results")
    linked = turns.join(placed, CALL, "left").join(tools.select("tool", "parameters"), "tool", "left")
    kind = F.when(is_call, 0).when(is_result & F.col("place").isNotNull(), 1).otherwise(2)
    parsed = F.when(F.try_parse_json("arguments").isNotNull() & F.col("arguments").rlike(r"^\s*\{"),
                    F.from_json("arguments", "map<string,variant>"))
    linked = linked.withColumns({"kind": kind, "parsed": parsed})
    linked = linked.withColumn("faults", F.when(is_call, argument_faults(F.col("parsed"), F.col("parameters"))))
    status = (F.when(is_result & F.col("call_turn").isNull(), "no_call").when(~is_call, "ok")
              .when(F.col("turn") > F.col("call_turn"), "repeated").when(F.col("parameters").isNull(), "unknown_tool")
              .when(F.col("parsed").isNull(), "bad_json").when(F.size("faults") > 0, "bad_arguments")
              .when(F.col("in_circle"), "circular").when(F.col("results").isNull(), "unanswered").otherwise("ok"))
    # fields stand in the order of their names
    call = F.when(is_call, F.struct(F.coalesce(F.try_parse_json("arguments"), F.to_variant_object(F.struct("arguments")))
                                    .alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name")))
    message = F.to_json(F.struct(F.col("text").alias("content"), "role", call.alias("tool_call"),
                                 F.when(is_result, F.col("call_id")).alias("tool_call_id")))
    moved = (F.col("kind") == 1) | (F.col("turn") == F.col("call_turn"))
    return linked.select("conv_id", "turn", F.when(moved, F.col("place")).otherwise(F.col("turn")).alias("place"),
                         F.when(moved, F.col("behind")).otherwise(0).alias("behind"),
                         "kind", "role", "call_id", status.alias("status"), "faults", message.alias("message"))
