"""Linking tool calls of chats to their results, checking the arguments and writing canonical JSON.

Calls and results meet in a join on conversation and call id. Calls may build on an earlier call; their depth in that
order is found by doubling: each round, a call takes over what its current forebear points at, so chains of any length
take a number of rounds that grows with its logarithm, and a hot conversation is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions import variant as V
from scorelake.operators.frames import broadcast_if_small
from scorelake.session import written

#: How each parameter type looks as a variant's type.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*|FLOAT", "boolean": "BOOLEAN", "object": "OBJECT.*", "array": "ARRAY.*"}


def call_depths(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, depth): 0 for calls that build on none, null for calls in or behind a circle.

    ``calls`` has conv_id, call_id and after (the call it builds on, or null; an unknown one counts as null).
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"))
    at = calls.join(known, ["conv_id", "after"], "left_semi").select("conv_id", "call_id", "after", F.lit(1).cast("long").alias("depth"))
    at = written(calls.join(at, ["conv_id", "call_id"], "left_anti").select("conv_id", "call_id", F.lit(None).cast("string").alias("after"), F.lit(0).cast("long").alias("depth")).unionAll(at), "call-order")
    reach, total = 1, at.count()
    while reach <= 2 * total and not at.where("after is not null").isEmpty():
        further = at.select("conv_id", F.col("call_id").alias("after"), F.col("after").alias("next"), F.col("depth").alias("more"))
        at = written(at.join(further, ["conv_id", "after"], "left").select(
            "conv_id", "call_id", F.col("next").alias("after"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "call-order")
        reach *= 2
    return at.select("conv_id", "call_id", F.when(F.col("after").isNull(), F.col("depth")).alias("depth"))


def _problems(parameters: Column, kinds: Column) -> Column:
    """Names of parameters that are missing, of another type, or not in the schema."""
    fits = lambda p: F.coalesce(F.regexp_like(F.get(F.map_values(F.map_filter(kinds, lambda k, _: k == p["parameter"])), F.lit(0)), p["pattern"]), ~p["required"])
    declared = F.transform(parameters, lambda p: p["parameter"])
    return F.array_union(F.transform(F.filter(parameters, lambda p: ~fits(p)), lambda p: p["parameter"]), F.array_except(F.map_keys(kinds), declared))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each call: conv_id, depth, turn, call_id, name, status, problems, message; and for each result without a call.

    ``calls``: conv_id, turn, call_id, name, arguments (JSON text), after. ``results``: conv_id, turn, call_id, content.
    ``schemas``: name, parameter, type (a key of ``TYPES``), required. Ordered by conversation, depth and turn, the rows
    are in topological order. ``status`` is the first that holds of: circular, unknown_tool, invalid_json (also when the
    arguments are no object or null), invalid_arguments (``problems`` names the parameters), no_result, orphan_result,
    ok. ``message`` is the call with its result as JSON with sorted keys and no white space. Of repeated ids in a
    conversation, the first by turn counts; rows without a call id are left out. Rows without a conversation id count as one
    conversation.
    """
    conversation = F.struct("conv_id").alias("conv_id")  # within a struct, null equals null in joins
    first = lambda rows, *rest: rows.where("call_id is not null").groupBy(conversation, "call_id").agg(F.min(F.struct("turn", *rest)).alias("r")).select("conv_id", "call_id", "r.*")
    calls = written(first(calls, "name", "arguments", "after"), "tool-calls")
    answers = first(results, "content").withColumnRenamed("turn", "answered")
    pattern = F.element_at(F.create_map(*[F.lit(x) for kv in TYPES.items() for x in kv]), F.col("type"))
    tools = schemas.groupBy("name").agg(F.collect_list(F.struct("parameter", F.concat(F.lit("^("), pattern, F.lit(")$")).alias("pattern"), "required")).alias("parameters"))
    tools = broadcast_if_small(tools)
    given = calls.withColumn("value", V.parse(F.col("arguments")))
    given = given.withColumn("fields", F.when(F.schema_of_variant("value").startswith("OBJECT"), F.expr("try_cast(value AS map<string, variant>)")))
    given = given.withColumn("kinds", F.transform_values("fields", lambda _, v: F.schema_of_variant(v)))
    linked = (
        given.join(tools, "name", "left").join(call_depths(calls), ["conv_id", "call_id"]).join(answers, ["conv_id", "call_id"], "left")
        .withColumn("problems", _problems(F.col("parameters"), F.col("kinds")))
    )
    status = (F.when(F.col("depth").isNull(), "circular").when(F.col("parameters").isNull(), "unknown_tool").when(F.col("kinds").isNull(), "invalid_json")
              .when(F.size("problems") > 0, "invalid_arguments").when(F.col("answered").isNull(), "no_result").otherwise("ok"))
    message = lambda value: F.to_json(F.struct(value.alias("arguments"), F.col("call_id").alias("id"), F.col("name"), F.col("content").alias("result")))
    done = linked.select("conv_id", "depth", "turn", "call_id", "name", status.alias("status"), "problems", message(F.col("value")).alias("message"))
    orphans = answers.join(calls, ["conv_id", "call_id"], "left_anti").select(
        "conv_id", F.lit(None).cast("long").alias("depth"), F.col("answered").alias("turn"), "call_id", F.lit(None).cast("string").alias("name"),
        F.lit("orphan_result").alias("status"), F.lit(None).cast("array<string>").alias("problems"),
        F.to_json(F.struct(F.col("call_id").alias("id"), F.col("content").alias("result"))).alias("message"))
    return done.unionByName(orphans).withColumn("conv_id", F.col("conv_id.conv_id"))
