"""Tool-call linking: calls joined with their results, put in order, checked and written as JSON."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None)}
KEY = ["conv_id", "call_id"]

#: By tool: each argument's JSON type, and the arguments that must be there.
Schemas = dict[str, tuple[dict[str, str], set[str]]]


def canonical(value: object) -> str:
    """JSON with sorted keys and without spare white space, so equal values give equal texts."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def argument_fault(name: str | None, arguments: object, schemas: Schemas) -> str | None:
    """What is wrong with a call's arguments by its tool's schema; null if nothing is."""
    if name not in schemas:
        return "unknown tool"
    types, required = schemas[name]
    if not isinstance(arguments, dict):
        return "arguments are no object"
    if missing := sorted(required - arguments.keys()):
        return f"missing {missing[0]}"
    for key, value in sorted(arguments.items()):
        if key not in types:
            return f"unknown argument {key}"
        if not isinstance(value, JSON_TYPES[types[key]]) or isinstance(value, bool) and types[key] in ("integer", "number"):
            return f"{key} is no {types[key]}"
    return None


def checked_record(schemas: Schemas) -> Column:
    """A struct of the call's ``fault`` and its canonical ``record`` with arguments and result."""

    @F.arrow_udf("struct<fault:string,record:string>")
    def check(ids: pa.Array, names: pa.Array, arguments: pa.Array, results: pa.Array) -> pa.Array:
        rows = []
        for call_id, name, text, result in zip(*(c.to_pylist() for c in (ids, names, arguments, results)), strict=True):
            try:
                parsed = json.loads(text or "")
                canonical(parsed).encode()
                fault = argument_fault(name, parsed, schemas)
            except UnicodeEncodeError:
                parsed, fault = text, "arguments hold half a character"
            except RecursionError:
                parsed, fault = text, "arguments are nested too deeply"
            except ValueError:
                parsed, fault = text, "arguments are no JSON"
            rows.append({"fault": fault, "record": canonical({"arguments": parsed, "id": call_id, "name": name, "result": result})})
        return pa.array(rows, pa.struct([("fault", pa.string()), ("record", pa.string())]))

    return check.asNondeterministic()("call_id", "name", "arguments", "result")


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level``: calls that wait for none have level 0, others one more than the
    highest they wait for.  Calls in a cycle, or after one, have no level.  Each round settles a
    level, so there are as many rounds as the longest chain of calls.
    """
    known = calls.select(*KEY).where("call_id is not null").distinct()
    waits = (calls.select(*KEY, F.explode("after").alias("before")).where("call_id is not null").distinct()
             .join(known.select("conv_id", F.col("call_id").alias("before")), ["conv_id", "before"], "left_semi").checkpoint())
    level, settled = 0, known.join(waits, KEY, "left_anti").select(*KEY, F.lit(0).alias("level")).checkpoint()
    newest = settled
    while not newest.isEmpty():
        level += 1
        touched = waits.join(newest.select("conv_id", F.col("call_id").alias("before")), ["conv_id", "before"], "left_semi").select(*KEY).distinct()
        blocked = (waits.join(touched, KEY, "left_semi")
                   .join(settled.select("conv_id", F.col("call_id").alias("before")), ["conv_id", "before"], "left_anti"))
        newest = touched.join(blocked, KEY, "left_anti").select(*KEY, F.lit(level).alias("level")).checkpoint()
        settled = settled.union(newest)
    return settled


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Schemas) -> DataFrame:
    """One row a call: ``conv_id, call_id, level, fault, record``.

    ``calls(conv_id, call_id, name, arguments, after)`` with arguments as JSON text and in ``after``
    the calls whose results it waits for; ``results(conv_id, call_id, content)``.  In the order of
    ``level`` every call comes after those it waits for; waiting for an unknown call counts as not
    waiting.  ``record`` is canonical JSON of the identifier, name, arguments and result.  ``fault``
    is null or tells what is wrong: the arguments, then a cycle, then a missing result.  Of repeated
    results the first in text order counts; repeated calls each have their row.  Calls without an
    identifier have no result and level 0.
    """
    answers = results.where("call_id is not null").groupBy(*KEY).agg(F.min("content").alias("result"), F.lit(True).alias("answered"))
    linked = calls.join(answers, KEY, "left").join(call_levels(calls), KEY, "left")
    linked = linked.withColumn("level", F.when(F.col("call_id").isNull(), 0).otherwise(F.col("level")))
    checked = linked.select(*KEY, "level", "answered", checked_record(schemas).alias("c"))
    fault = F.coalesce("c.fault", F.when(F.col("level").isNull(), "cycle"), F.when(F.col("answered").isNull(), "no result"))
    return checked.select(*KEY, "level", fault.alias("fault"), "c.record")
