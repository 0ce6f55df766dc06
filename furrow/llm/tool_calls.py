"""Chats with tool calls as ordered lines of canonical JSON.

Calls and results are joined by their identifier, put in topological order (a
call that uses another call's result comes after it), checked against the
tools' parameter schemas and written with sorted keys and no spare white space.
Everything is DataFrame functions; no conversation is gathered in one row or
task, so a conversation may be of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.tables import stored

_KEY = ["conv_id", "call_id"]


def _depths(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, depth): how many calls lead to each one, null where
    they lead in a circle.

    Each round joins every call with the furthest ancestor known so far, which
    doubles the distance, so long chains take few rounds."""
    known = calls.select(*_KEY)
    parent = known.withColumnRenamed("call_id", "ancestor")
    linked = calls.select(*_KEY, F.col("uses").alias("ancestor")).join(parent.withColumn("_found", F.lit(1)), ["conv_id", "ancestor"], "left")
    state = stored(
        linked.select(*_KEY, F.when(F.col("_found") == 1, F.col("ancestor")).alias("ancestor"), F.coalesce("_found", F.lit(0)).cast("long").alias("depth")),
        "call-depths",
    )
    total = state.count()
    reach = 1
    while reach <= total and not state.where(F.col("ancestor").isNotNull()).isEmpty():
        further = state.select("conv_id", F.col("call_id").alias("ancestor"), F.col("ancestor").alias("_next"), F.col("depth").alias("_more"))
        state = stored(
            state.join(further, ["conv_id", "ancestor"], "left").select(
                *_KEY, F.col("_next").alias("ancestor"), (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth")
            ),
            "call-depths",
        )
        reach *= 2
    return state.select(*_KEY, F.when(F.col("ancestor").isNull(), F.col("depth")).alias("depth"))


def _type_name(value: Column) -> Column:
    """The JSON type of a variant: string, number, boolean, array, object or null."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
        .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object").otherwise("number")
    )


def _problems() -> Column:
    """What is wrong with the arguments in ``given`` by the tool's ``parameters``."""
    given = F.coalesce(F.col("given"), F.expr("cast(map() as map<string, variant>)"))
    names = F.transform("parameters", lambda p: p["name"])
    wrong = F.transform(
        "parameters",
        lambda p: F.when(~F.map_contains_key(given, p["name"]), F.when(p["required"], F.concat(F.lit("missing "), p["name"]))).when(
            _type_name(F.element_at(given, p["name"])) != p["type"], F.concat(p["name"], F.lit(" is no "), p["type"])
        ),
    )
    unknown = F.transform(F.array_except(F.map_keys(given), names), lambda k: F.concat(F.lit("unknown "), k))
    return (
        F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("given").isNull(), F.array(F.lit("arguments are no JSON object")))
        .otherwise(F.array_sort(F.concat(F.filter(wrong, lambda x: x.isNotNull()), unknown)))
    )


def linked_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame, messages: DataFrame | None = None) -> DataFrame:
    """One row per call, result and message: conv_id, call_id, kind (call,
    result or message), depth, turn, problems (array of text) and line (canonical JSON).
    Sorted by conv_id, depth, turn, call_id and kind, the lines are the chat.

    - ``calls``: conv_id, turn, call_id, name, arguments (JSON text) and uses,
      the call_id whose result the call needs, or null.
    - ``results``: conv_id, turn, call_id, content.
    - ``tools``: name, parameter, type (string, number, boolean, array or
      object) and required.
    - ``messages``: conv_id, turn, role, content: turns that are neither calls
      nor results, such as instructions to the assistant. All come back, with a
      null call_id and, as they wait for no call, depth 0.

    Of rows that repeat a call or a result, the first by turn counts. Calls and
    results without conv_id or call_id cannot be linked and are left out. A call that
    uses an unknown call starts a chat of its own. Calls that use each other in
    a circle have a null depth. A result without a call, and a call without a
    result, say so in problems. Other columns are ignored.
    """
    first = lambda df, *columns: df.dropna(subset=_KEY).groupBy(*_KEY).agg(F.min(F.struct("turn", *columns)).alias("x")).select(*_KEY, "x.*")
    calls = stored(first(calls, "name", "arguments", "uses"), "calls")
    results = stored(first(results, "content"), "results")
    parameters = tools.dropna(subset=["name", "parameter"]).groupBy("name").agg(
        F.collect_set(F.struct(F.col("parameter").alias("name"), "type", F.coalesce("required", F.lit(False)).alias("required"))).alias("parameters")
    )
    answered = results.select(*_KEY, F.lit(True).alias("answered"))
    checked = (
        calls.join(_depths(calls), _KEY)
        .join(parameters, "name", "left")
        .join(answered, _KEY, "left")
        .withColumn("given", F.from_json("arguments", "map<string, variant>"))
        .withColumn("problems", _problems())
    )
    circle = F.when(F.col("depth").isNull(), F.array(F.lit("circular"))).otherwise(F.array().cast("array<string>"))
    silent = F.when(F.col("answered").isNull(), F.array(F.lit("no result"))).otherwise(F.array().cast("array<string>"))
    # Variants write their keys in order, at every level.
    arguments = F.coalesce(F.to_json(F.try_parse_json("arguments")), F.to_json(F.struct("arguments")))
    quoted = lambda column: F.regexp_extract(F.to_json(F.struct(F.coalesce(F.col(column).cast("string"), F.lit("")).alias("x"))), r'(?s)^\{"x":(.*)\}$', 1)
    call_line = F.concat(F.lit('{"arguments":'), arguments, F.lit(',"id":'), quoted("call_id"), F.lit(',"name":'), quoted("name"), F.lit(',"role":"call"}'))
    result_line = F.concat(F.lit('{"content":'), quoted("content"), F.lit(',"id":'), quoted("call_id"), F.lit(',"role":"result"}'))
    columns = [*_KEY, "kind", "depth", "turn", "problems", "line"]
    said = checked.withColumn("problems", F.concat("problems", circle, silent)).withColumn("kind", F.lit("call")).withColumn("line", call_line)
    depths = checked.select(*_KEY, "depth", F.lit(True).alias("called"))
    heard = (
        results.join(depths, _KEY, "left")
        .withColumn("problems", F.when(F.col("called").isNull(), F.array(F.lit("no call"))).otherwise(F.array().cast("array<string>")))
        .withColumn("kind", F.lit("result"))
        .withColumn("line", result_line)
    )
    chat = said.select(*columns).unionByName(heard.select(*columns))
    if messages is None:
        return chat
    told = messages.select(
        "conv_id",
        F.lit(None).cast("string").alias("call_id"),
        F.lit("message").alias("kind"),
        F.lit(0).cast("long").alias("depth"),
        "turn",
        F.array().cast("array<string>").alias("problems"),
        F.to_json(F.struct(F.coalesce("content", F.lit("")).alias("content"), "role")).alias("line"),
    )
    return chat.unionByName(told)
