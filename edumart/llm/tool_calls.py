"""Linking tool calls and their results in chats, as canonical JSON in a valid order.

Calls and results are joined by their identifier.  A call that uses the result
of another one names it as {"$result": "<call id>"} in its arguments; it is put
after that call, whatever the order of the messages.  Arguments are checked
against the tool's JSON schema.  All of it runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edumart.llm.texts import stored

SCHEMA = "properties map<string, struct<type: string>>, required array<string>"
USED_RESULT = r'"\$result":"((?:[^"\\]|\\.)*)"'

# The types of a JSON schema, by patterns of the names that Spark gives to a value's type.
TYPES = {
    "string": "^STRING", "integer": "^BIGINT", "number": "^(BIGINT|DECIMAL|DOUBLE|FLOAT)", "boolean": "^BOOLEAN",
    "object": "^OBJECT", "array": "^ARRAY", "null": "^VOID",
}


def argument_errors(arguments: str, properties: str, required: str) -> Column:
    """What is wrong with a variant of arguments, as an array of texts; empty if nothing is.

    ``arguments`` is null where the text is no JSON.  A property without a type,
    or of a type that is not known here, takes any value.
    """
    is_object = F.coalesce(F.expr(f"schema_of_variant({arguments})").startswith("OBJECT"), F.lit(False))
    given = F.when(is_object, F.expr(f"cast({arguments} as map<string, variant>)"))
    names = F.map_keys(given)
    pattern = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])
    wanted = lambda name: pattern[F.col(properties)[name]["type"]]
    missing = F.transform(F.array_except(F.coalesce(F.col(required), F.array().cast("array<string>")), names),
                          lambda name: F.concat(F.lit("missing "), name))
    unknown = F.transform(F.array_except(names, F.map_keys(properties)), lambda name: F.concat(F.lit("unknown "), name))
    wrong = F.filter(F.map_entries(given), lambda e: F.coalesce(
        ~F.rlike(F.call_function("schema_of_variant", e["value"]), wanted(e["key"])), F.lit(False)))
    wrong = F.transform(wrong, lambda e: F.concat(e["key"], F.lit(" is no "), F.col(properties)[e["key"]]["type"]))
    return F.when(F.col(properties).isNull(), F.array(F.lit("unknown tool"))).when(
        ~is_object, F.array(F.lit("arguments are no object"))).otherwise(F.array_sort(F.concat(missing, unknown, wrong)))


def in_order(calls: DataFrame) -> DataFrame:
    """conv_id, call_id, at_turn, depth and in_circle of every call, so that a used result comes first.

    A call stands at its own turn, or at the latest turn of those it waits for
    if that is later, and one step deeper than they do.  Calls are settled in
    rounds, as many as the longest chain has links; those that wait for each
    other in a circle keep their own turns.
    """
    waits = calls.select("conv_id", "call_id", "turn", F.explode(F.array_distinct("uses")).alias("used"))
    known = calls.select("conv_id", F.col("call_id").alias("used"))
    waits = stored(waits.join(known, ["conv_id", "used"], "left_semi"), "waits")
    nobody = waits.select("conv_id", "call_id").distinct()
    free = calls.join(nobody, ["conv_id", "call_id"], "left_anti").select(
        "conv_id", "call_id", F.col("turn").alias("at_turn"), F.lit(0).alias("depth"))
    settled = stored(free, "settled")
    while not waits.isEmpty():
        done = settled.withColumnRenamed("call_id", "used")
        ready = waits.join(done, ["conv_id", "used"], "left").groupBy("conv_id", "call_id", "turn").agg(
            F.max(F.struct("at_turn", "depth")).alias("last"), F.max("depth").alias("deepest"),
            F.count_if(F.col("at_turn").isNull()).alias("open")).where("open = 0")
        ready = stored(ready.select("conv_id", "call_id", F.greatest("turn", "last.at_turn").alias("at_turn"),
                                    (F.col("deepest") + 1).alias("depth")), "settled")
        if ready.isEmpty():
            break
        settled = settled.unionByName(ready)
        waits = stored(waits.join(ready, ["conv_id", "call_id"], "left_anti"), "waits")
    circle = waits.groupBy("conv_id", "call_id").agg(F.min("turn").alias("at_turn")).withColumn("depth", F.lit(0))
    return settled.withColumn("in_circle", F.lit(False)).unionByName(circle.withColumn("in_circle", F.lit(True)))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each call and each result, with its place in the chat, its errors and its canonical JSON.

    calls: conv_id, turn, call_id, name, arguments (JSON text); results: conv_id,
    turn, call_id, content; tools: name, parameters (JSON schema).  Sorted by
    at_turn, depth, call_id, kind and turn, a chat has every call after the calls
    it uses, and every result after its call.

    linked tells whether a call has a result, or a result its call.  A call id
    that repeats in a chat belongs to its first call; the others are in error.
    Null ids link with nothing.  In JSON, keys are sorted and no spaces stand
    between values; arguments that are no JSON are kept as a string.
    """
    calls = calls.select("conv_id", "turn", "call_id", "name", "arguments", F.expr("try_parse_json(arguments)").alias("parsed"))
    first = calls.where("call_id is not null").groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "name", "arguments")).alias("own"))
    used = F.regexp_extract_all(F.to_json(F.expr("try_parse_json(own.arguments)")), F.lit(USED_RESULT), F.lit(1))
    placed = stored(in_order(first.select("conv_id", "call_id", "own.turn", F.coalesce(used, F.array().cast("array<string>")).alias("uses"))), "places")
    answered = results.select("conv_id", "call_id").distinct().withColumn("answered", F.lit(True))

    schemas = tools.groupBy("name").agg(F.from_json(F.min("parameters"), SCHEMA).alias("schema")).select(
        "name", F.coalesce("schema.properties", F.expr("cast(map() as map<string, struct<type: string>>)")).alias("properties"),
        F.col("schema.required").alias("required"))
    rows = calls.join(schemas, "name", "left").withColumn("errors", argument_errors("parsed", "properties", "required"))
    rows = rows.join(first, ["conv_id", "call_id"], "left").join(placed, ["conv_id", "call_id"], "left")
    rows = rows.join(answered, ["conv_id", "call_id"], "left")
    own = F.coalesce(F.struct("turn", "name", "arguments").eqNullSafe(F.col("own")), F.lit(False))
    more = F.when(F.col("in_circle"), F.array(F.lit("waits for itself"))).when(
        F.col("call_id").isNull(), F.array(F.lit("no call id"))).when(
        ~own, F.array(F.lit("repeated call id"))).otherwise(F.array().cast("array<string>"))
    as_text = F.regexp_extract(F.to_json(F.struct("arguments")), r'(?s)^\{"arguments":(.*)\}$', 1)
    given = F.coalesce(F.to_json("parsed"), F.when(F.col("arguments").isNotNull(), as_text), F.lit("null"))
    rest = F.to_json(F.struct(F.col("call_id").alias("id"), "name"), {"ignoreNullFields": "false"})
    out = rows.select(
        "conv_id", F.when(own, F.col("at_turn")).otherwise(F.col("turn")).alias("at_turn"), F.coalesce("depth", F.lit(0)).alias("depth"),
        "call_id", F.lit("call").alias("kind"), "turn", (own & F.coalesce("answered", F.lit(False))).alias("linked"),
        F.concat("errors", more).alias("errors"),
        F.concat(F.lit('{"arguments":'), given, F.lit(","), F.substring(rest, 2, 1 << 30)).alias("json"))

    said = results.select("conv_id", "turn", "call_id", "content").join(placed, ["conv_id", "call_id"], "left")
    linked = F.col("at_turn").isNotNull()
    return out.unionByName(said.select(
        "conv_id", F.greatest("turn", "at_turn").alias("at_turn"), F.coalesce("depth", F.lit(0)).alias("depth"), "call_id",
        F.lit("result").alias("kind"), "turn", linked.alias("linked"),
        F.when(linked, F.array().cast("array<string>")).otherwise(F.array(F.lit("no such call"))).alias("errors"),
        F.to_json(F.struct("content", F.col("call_id").alias("id")), {"ignoreNullFields": "false"}).alias("json")))
