"""Chats with tool calls as canonical JSON records, each call linked to its result.

Calls and results are joined by conversation and call id.  An argument may
refer to the result of another call as ``"@call_id"``; calls are ranked so
that each comes after those it refers to.  Arguments are checked against the
tool's parameters, and every call with its result becomes one JSON record with
sorted keys.  There is one row per call, ordered by (conv_id, turn, level,
call_index), so a very long conversation never gathers in one task.

``format_chats`` adds the messages: each becomes a record too, before the calls
it makes.  Only a result that is already part of a call's record has none of
its own.  Messages have the status ``message``, results that match no call
``no_call``, and further results of an answered call ``repeated_result``.

The ``status`` of a call is the first that applies: ``bad_json``, ``unknown_tool``,
``bad_arguments``, ``unresolved`` (refers to a missing call, to itself or in a
circle), ``no_result`` or ``ok``.

Defined cases: null columns count as missing values, so a call without id has
no result; of several results with one id the earliest counts, then the
smallest; calls that share an id share its result; an empty table gives no
rows; other columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parameter types and how the values of each show up in parsed JSON.
TYPES = {
    "string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
    "array": "ARRAY.*", "object": "OBJECT.*",
}

# tool -> parameter -> (type, required)
Tools = dict[str, dict[str, tuple[str, bool]]]


def valid_arguments(parsed: Column, keys: Column, parameters: dict[str, tuple[str, bool]]) -> Column:
    """All required parameters are there, none is unknown, and types fit."""
    checks = [F.size(F.array_except(keys, F.array(*[F.lit(p) for p in parameters]).cast("array<string>"))) == 0]
    for name, (kind, required) in parameters.items():
        found = F.schema_of_variant(F.try_variant_get(parsed, f"$.{name}", "variant"))
        checks.append(F.coalesce(found.rlike(f"^({TYPES[kind]})$"), F.lit(not required)))
    return reduce(lambda a, b: a & b, checks)


def call_levels(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and level of every call that can be ordered: 0 without references, else one more than the deepest."""
    keep = StorageLevel.MEMORY_AND_DISK
    needs = (
        calls.groupBy("conv_id", "call_id").agg(F.array_distinct(F.flatten(F.collect_set("refers_to"))).alias("needs"))
        .persist(keep)
    )
    ranked = needs.where(F.size("needs") == 0).select("conv_id", "call_id", F.lit(0).alias("level"))
    edges = needs.select("conv_id", "call_id", F.size("needs").alias("n"), F.explode("needs").alias("need")).persist(keep)
    level = 0
    while True:
        done = ranked.select("conv_id", F.col("call_id").alias("need"), F.col("level").alias("need_level"))
        level += 1
        following = (
            edges.join(done, ["conv_id", "need"]).groupBy("conv_id", "call_id", "n")
            .agg(F.count("*").alias("ready"), F.max("need_level").alias("deepest"))
            .where((F.col("ready") == F.col("n")) & (F.col("deepest") == level - 1))
            .select("conv_id", "call_id", F.lit(level).alias("level"))
            .persist(keep)
        )
        if following.isEmpty():
            return ranked
        ranked = ranked.unionByName(following)


def link_tool_calls(messages: DataFrame, tools: Tools) -> DataFrame:
    """One row per call in ``messages`` (conv_id, turn, role, content, calls, call_id).

    ``calls`` is an array of (id, name, arguments) on the messages that call
    tools; ``call_id`` names the call that a message of role ``tool`` answers.
    """
    calls = (
        messages.select("conv_id", "turn", F.posexplode("calls").alias("call_index", "call"))
        .select("conv_id", "turn", "call_index", F.col("call.id").alias("call_id"), F.col("call.name").alias("name"), "call.arguments")
        .withColumn("refers_to", F.coalesce(F.regexp_extract_all("arguments", F.lit('"@([^"]+)"'), F.lit(1)), F.array().cast("array<string>")))
        .withColumn("parsed", F.try_parse_json("arguments"))
        .withColumn("keys", F.coalesce(F.json_object_keys("arguments"), F.array().cast("array<string>")))
    )
    results = (
        messages.where("role = 'tool' and call_id is not null").groupBy("conv_id", "call_id")
        .agg(F.min(F.struct("turn", "content")).alias("result"))
    )
    linked = calls.join(results, ["conv_id", "call_id"], "left").join(
        call_levels(calls.where("call_id is not null")), ["conv_id", "call_id"], "left"
    )
    fits = reduce(
        lambda rest, tool: F.when(F.col("name") == tool, valid_arguments(F.col("parsed"), F.col("keys"), tools[tool])).otherwise(rest),
        tools, F.lit(False),
    )
    status = (
        F.when(F.col("parsed").isNull(), "bad_json")
        .when(~F.coalesce(F.col("name").isin(*tools), F.lit(False)), "unknown_tool")
        .when(~fits, "bad_arguments")
        .when(F.col("level").isNull() & F.col("call_id").isNotNull(), "unresolved")
        .when(F.col("result").isNull(), "no_result")
        .otherwise("ok")
    )
    record = F.to_json(F.struct(
        F.to_json("parsed").alias("arguments"), F.col("call_id").alias("id"), F.col("name"),
        F.col("result.content").alias("result"),
    ))
    return linked.select(
        "conv_id", "turn", "level", "call_index", "call_id", "name", status.alias("status"), record.alias("record")
    )


def format_chats(messages: DataFrame, tools: Tools) -> DataFrame:
    """One row per message and call of ``messages``, with the columns of ``link_tool_calls``.

    Sorted by (conv_id, turn, level, call_index), nulls first, a message comes
    before its calls.
    """
    is_result = F.coalesce(F.col("role") == "tool", F.lit(False))
    called = (
        messages.select("conv_id", F.explode("calls").alias("call")).select("conv_id", F.col("call.id").alias("call_id"))
        .where("call_id is not null").distinct().withColumn("called", F.lit(True))
    )
    # the same order as that by which a call chooses its result
    earliest = Window.partitionBy("conv_id", "call_id").orderBy("turn", "content")
    results = (
        messages.where(is_result & F.col("call_id").isNotNull()).withColumn("place", F.row_number().over(earliest))
        .join(called, ["conv_id", "call_id"], "left")
        .withColumn("status", F.when(F.col("called").isNull(), "no_call").when(F.col("place") > 1, "repeated_result"))
        .where("status is not null")
    )
    others = messages.where(~is_result | F.col("call_id").isNull()).withColumn("status", F.when(is_result, "no_call").otherwise("message"))
    columns = ["conv_id", "turn", "role", "content", "call_id", "status"]
    record = F.to_json(F.struct("call_id", "content", "role"))
    alone = others.select(*columns).unionByName(results.select(*columns)).select(
        "conv_id", "turn", F.lit(None).cast("int").alias("level"), F.lit(None).cast("int").alias("call_index"), "call_id",
        F.lit(None).cast("string").alias("name"), "status", record.alias("record"),
    )
    return alone.unionByName(link_tool_calls(messages, tools))
