"""Link tool calls with their results, order them, check their arguments, and write canonical JSON.

Calls and results meet in a hash join on conversation and call identifier. A
call that uses another call's result, by a ``{"$result": id}`` argument, comes
after it. Where every call of a conversation only uses earlier ones, as in any
log of real calls, the order of turns already meets that. In other conversations
calls are ordered by depth, one more than that of the deepest call they use,
which is found round by round over all of them at once. No step handles a whole
conversation in one task.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from aerolake.llm.tables import settled

#: Rounds of depths after which the calls placed so far are stored as one table.
MERGED = 20
KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict,
         "null": type(None)}
#: Halves of surrogate pairs that stand alone, which JSON can state but UTF-8 can't.
HALVES = re.compile("[\ud800-\udfff]")


def canonical(text: str | None) -> str | None:
    """JSON with sorted keys and no spare space; None if it isn't valid JSON or is nested too deeply to read."""
    try:
        written = json.dumps(json.loads(text or ""), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
        return HALVES.sub(lambda x: f"\\u{ord(x[0]):04x}", written)
    except (ValueError, RecursionError):
        return None


def used_results(value: object) -> list[str]:
    """Identifiers of the calls whose results stand in a call's arguments."""
    if isinstance(value, dict):
        own = [value["$result"]] if set(value) == {"$result"} and isinstance(value["$result"], str) else []
        return own + [x for part in value.values() for x in used_results(part)]
    return [x for part in value for x in used_results(part)] if isinstance(value, list) else []


def argument_problem(text: str | None, schema: str | None) -> str | None:
    """What is wrong with arguments under a JSON schema; None if nothing is.

    ``type`` (one or several), ``enum``, ``properties``, ``required``,
    ``additionalProperties`` and ``items`` are checked at every depth, other
    keywords aren't. Results of other calls fit anywhere.
    """
    if schema is None:
        return "unknown tool"
    if canonical(text) is None or not isinstance(arguments := json.loads(text), dict):
        return "not a JSON object"
    if canonical(schema) is None or not isinstance(stated := json.loads(schema), dict):
        return "unreadable schema"
    try:
        return _problem_of(arguments, {"properties": {}} | stated, "")
    except RecursionError:
        return "nested too deeply"


def _problem_of(value: object, schema: object, name: str) -> str | None:
    """The first problem of a value called ``name`` (empty for the arguments as a whole), its parts in order of their names."""
    if not isinstance(schema, dict) or name and isinstance(value, dict) and set(value) == {"$result"}:
        return None
    kinds = schema.get("type", [])
    kinds = [x for x in (kinds if isinstance(kinds, list) else [kinds]) if isinstance(x, str)]
    fits = [isinstance(value, KINDS[x]) and (x == "boolean" or not isinstance(value, bool)) for x in kinds if x in KINDS]
    if name and fits and not any(fits) and not used_results(value):
        return f"{name} is not {' or '.join(kinds)}"
    if isinstance(schema.get("enum"), list) and json.dumps(value, sort_keys=True) not in [json.dumps(x, sort_keys=True) for x in schema["enum"]]:
        return f"{name or 'value'} is not among its values"
    lead = f"{name}." if name else ""
    if isinstance(value, dict):
        required, known = schema.get("required", []), schema.get("properties")
        for missing in sorted({x for x in required if isinstance(x, str)} - set(value) if isinstance(required, list) else ()):
            return f"missing {lead}{missing}"
        for part, inner in sorted(value.items()):
            if isinstance(known, dict) and part not in known and schema.get("additionalProperties", False) is False:
                return f"unexpected {lead}{part}"
            if isinstance(known, dict) and (found := _problem_of(inner, known.get(part), lead + part)):
                return found
    if isinstance(value, list):
        return next((found for at, inner in enumerate(value) if (found := _problem_of(inner, schema.get("items"), f"{name}[{at}]"))), None)
    return None


@F.pandas_udf(ArrayType(StringType()))
def _used(arguments: pd.Series) -> pd.Series:
    def used(text: str) -> list[str]:
        try:
            return sorted({x for x in used_results(json.loads(text)) if not HALVES.search(x)}) if canonical(text) else []
        except RecursionError:
            return []

    return arguments.map(used)


@F.pandas_udf(StringType())
def _problem(arguments: pd.Series, schemas: pd.Series) -> pd.Series:
    return pd.Series([argument_problem(x, y) for x, y in zip(arguments, schemas, strict=True)], dtype=object)


@F.pandas_udf(StringType())
def _formatted(names: pd.Series, ids: pd.Series, arguments: pd.Series, results: pd.Series) -> pd.Series:
    def one(name: str, call: str, text: str, result: str) -> str:
        parts = [canonical(text) or json.dumps(text, ensure_ascii=False), *(json.dumps(x, ensure_ascii=False) for x in (call, name, result))]
        return '{"arguments":%s,"id":%s,"name":%s,"result":%s}' % tuple(parts)

    return pd.Series([one(*x) for x in zip(names, ids, arguments, results, strict=True)], dtype=object)


def linked_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per tool call, with its result, place, check and canonical JSON.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name`` and ``arguments``
    (JSON text), ``results`` has ``conv_id``, ``call_id`` and ``content``, and
    ``schemas`` has ``name`` and ``schema`` (JSON text, one row per tool). Of
    calls with one identifier in a conversation the earliest counts, then the
    smallest name and arguments; of results the smallest content. Rows without
    conversation or identifier are left out.

    Returns ``conv_id``, ``call_id``, ``place`` (1 for the first call),
    ``problem`` (null if the arguments are valid) and ``message``. Calls are
    placed by turn and identifier. If a call of the conversation uses one that
    isn't before it in that order, depth comes first, and calls in or behind a
    circle have no place. A null turn comes first. A call without a result has
    a null one. Empty tables are fine and other columns are ignored.
    """
    key = ["conv_id", "call_id"]
    calls = (calls.dropna(subset=key).groupBy(key).agg(F.min(F.struct("turn", "name", "arguments")).alias("call"))
             .select(*key, "call.*").withColumn("uses", _used(F.coalesce("arguments", F.lit("")))))
    results = results.dropna(subset=key).groupBy(key).agg(F.min("content").alias("result"))
    calls = settled(calls.join(results, key, "left").join(schemas.select("name", "schema").dropDuplicates(["name"]), "name", "left"))
    return calls.join(_places(calls), key, "left").select(
        *key, "place", _problem("arguments", "schema").alias("problem"),
        _formatted("name", "call_id", "arguments", "result").alias("message"))


def _places(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``place`` of all calls that have one.

    Calls are dealt out in order, and the calls that a conversation has in
    earlier parts are added to a call's number within its own part.
    """
    key = ["conv_id", "call_id"]
    used = calls.select("conv_id", F.col("call_id").alias("used"), F.col("turn").alias("used_turn"))
    links = calls.select(*key, "turn", F.explode("uses").alias("used")).join(used, ["conv_id", "used"])
    late = F.struct("used_turn", "used") >= F.struct("turn", "call_id")
    tangled = settled(links.where(late).select("conv_id").distinct())
    straight = calls.join(tangled, "conv_id", "left_anti").select(*key, "turn", F.lit(0).alias("depth"))
    knotted = calls.join(tangled, "conv_id", "left_semi")
    order = ["depth", "turn", "call_id"]
    dealt = settled(straight.unionByName(knotted.select(*key, "turn").join(_depths(knotted.select(*key, "uses")), key))
                    .repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy("conv_id", "part").agg(F.count("*").alias("calls"))
              .select("conv_id", "part", F.coalesce(F.sum("calls").over(earlier), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order))
    return dealt.withColumn("within", within).join(before, ["conv_id", "part"]).select(
        *key, (F.col("before") + F.col("within")).alias("place"))


def _depths(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``depth`` of all calls that aren't in or behind a circle."""
    key = ["conv_id", "call_id"]
    present = calls.select("conv_id", F.col("call_id").alias("used"))
    waiting = settled(calls.select(*key, F.explode("uses").alias("used")).join(present, ["conv_id", "used"]))
    done = ready = settled(calls.select(*key).join(waiting, key, "left_anti").withColumn("depth", F.lit(0)))
    depth = 0
    while not ready.isEmpty():
        depth += 1
        open_before = waiting.select(*key).distinct()
        waiting = settled(waiting.join(ready.select("conv_id", F.col("call_id").alias("used")), ["conv_id", "used"], "left_anti"))
        ready = settled(open_before.join(waiting, key, "left_anti").withColumn("depth", F.lit(depth)))
        done = done.unionByName(ready)
        if depth % MERGED == 0:
            done = settled(done)
    return done
