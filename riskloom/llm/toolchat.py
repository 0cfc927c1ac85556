"""Chat messages with tool calls, linked, ordered and written as canonical JSON.

Calls and results meet in a join on conversation and call id.  A call whose arguments refer
to the result of another, as {"$result": "<call id>"}, comes after that result, and every
result after its call, even if the messages were recorded in another order.
"""

from __future__ import annotations

import json
import re
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.llm.components import stored

REFERENCE = r'"\$result"\s*:\s*"([^"]*)"'
KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}
ID = ["conv_id", "call_id"]

#: Keywords that limit values of one kind; the others always pass them.
LIMITS = {
    "minimum": ("number", lambda value, limit: value >= limit),
    "maximum": ("number", lambda value, limit: value <= limit),
    "exclusiveMinimum": ("number", lambda value, limit: value > limit),
    "exclusiveMaximum": ("number", lambda value, limit: value < limit),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, limit: re.search(limit, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
}
#: Keywords that check values in other ways, and those that check nothing.
CHECKS = {"type", "enum", "const", "required", "properties", "additionalProperties", "items", "anyOf", "oneOf", "allOf", "$ref"}
REMARKS = {"$schema", "$id", "$comment", "$defs", "definitions", "title", "description", "default", "examples", "format",
           "deprecated", "readOnly", "writeOnly"}


def is_kind(value: Any, kind: str) -> bool:
    """Whether a JSON value is of a type of JSON Schema; 2.0 is an integer, true is no number."""
    if kind in ("integer", "number") and isinstance(value, bool):
        return False
    return isinstance(value, KINDS.get(kind, ())) or kind == "integer" and isinstance(value, float) and value.is_integer()


def equal(a: Any, b: Any) -> bool:
    """Whether two JSON values are equal; true and 1 are not."""
    return a == b and isinstance(a, bool) == isinstance(b, bool)


def referred(whole: dict, path: str) -> Any:
    """The part of a schema that a path such as #/$defs/name leads to; None if there is none."""
    start, *names = path.split("/")
    part = whole if start == "#" else None
    for name in names:
        part = part.get(name.replace("~1", "/").replace("~0", "~")) if isinstance(part, dict) else None
    return part


def fault(value: Any, schema: dict | bool, at: str = "arguments", whole: dict | None = None) -> str | None:
    """First departure of a value from a JSON schema, or a keyword that can't be checked.

    References lead to parts of ``whole``, the schema itself at first.  A value that stands for
    the result of another call fits every schema.
    """
    whole = schema if whole is None else whole
    if isinstance(value, dict) and "$result" in value or schema is True:
        return None
    if schema is False:
        return f"{at}: not allowed"
    if unknown := sorted(schema.keys() - LIMITS.keys() - CHECKS - REMARKS):
        return f"{at}: can't check {unknown[0]}"
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(is_kind(value, k) for k in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    if not any(equal(value, v) for v in schema.get("enum", [schema["const"]] if "const" in schema else [value])):
        return f"{at}: not among the allowed values"
    for name, (kind, fits) in LIMITS.items():
        if name in schema and is_kind(value, kind) and not fits(value, schema[name]):
            return f"{at}: breaks {name} {schema[name]}"
    parts: list[tuple[Any, dict | bool, str]] = [(value, s, at) for s in schema.get("allOf", [])]
    if "$ref" in schema:
        if (part := referred(whole, schema["$ref"])) is None:
            return f"{at}: can't find {schema['$ref']}"
        parts.append((value, part, at))
    for name, most in (("anyOf", None), ("oneOf", 1)):
        fitting = sum(fault(value, s, at, whole) is None for s in schema.get(name, []))
        if name in schema and (not fitting or most and fitting > most):
            return f"{at}: fits {fitting} schemas of {name}"
    if isinstance(value, dict):
        known, other = schema.get("properties", {}), schema.get("additionalProperties", True)
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name not in known and other is False:
                return f"{at}.{name}: unknown"
        parts += [(value[n], known.get(n, other), f"{at}.{n}") for n in sorted(value)]
    elif isinstance(value, list):
        parts += [(v, schema.get("items", True), f"{at}[{k}]") for k, v in enumerate(value)]
    return next((found for part in parts if (found := fault(*part, whole))), None)


def canonical(value: Any) -> str:
    """JSON with sorted names and without spaces."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


@F.pandas_udf(StructType([StructField("line", StringType()), StructField("fault", StringType())]))
def written(role: pd.Series, text: pd.Series, call: pd.Series, tool: pd.Series, arguments: pd.Series, schema: pd.Series) -> pd.DataFrame:
    """The message as a JSON line, and what is wrong with the arguments of a call."""
    def one(role, text, call, tool, arguments, schema) -> tuple[str, str | None]:
        message, wrong = {"role": role, "content": text}, None
        if call is not None:
            message["call_id"] = call
        if tool is not None:
            message["tool"] = tool
            try:
                message["arguments"] = json.loads(arguments or "{}")
                wrong = "unknown tool" if schema is None else fault(message["arguments"], json.loads(schema))
            except ValueError:
                message["arguments"], wrong = arguments, "arguments: not JSON"
            except (re.error, RecursionError) as error:
                wrong = f"schema: {error}"
        return canonical({k: v for k, v in message.items() if v is not None}), wrong

    rows = [one(*(None if pd.isna(x) else x for x in row)) for row in zip(role, text, call, tool, arguments, schema)]
    return pd.DataFrame(rows, columns=["line", "fault"])


def _placed(calls: DataFrame) -> DataFrame:
    """Place in the conversation of every call and its result, after all that it needs.

    A place is (turn, step).  Each round places the calls whose needs all have a place; calls
    that wait for each other, or for a result that never comes, are left out.
    """
    here = F.struct(F.col("turn").alias("turn"), F.lit(0).alias("step"))

    def answered(rows: DataFrame) -> DataFrame:
        after = F.struct(F.col("at.turn"), (F.col("at.step") + 1).alias("step"))
        own = F.struct(F.col("result_turn").alias("turn"), F.lit(0).alias("step"))
        return rows.select(*ID, "at", F.when(F.col("result_turn").isNotNull(), F.greatest(after, own)).alias("result_at"))

    done = answered(calls.filter(F.size("needs") == 0).withColumn("at", here))
    waiting = stored(calls.filter(F.size("needs") > 0), "waiting-calls")
    new = done
    while not waiting.isEmpty():
        edges = waiting.select(*ID, F.explode("needs").alias("need"))
        ready = (edges.join(done.select("conv_id", F.col("call_id").alias("need"), "result_at"), ["conv_id", "need"])
                 .groupBy(*ID).agg(F.count("result_at").alias("found"), F.max("result_at").alias("last")))
        found = waiting.join(ready, ID).filter(F.col("found") == F.size("needs"))
        new = stored(answered(found.withColumn("at", F.greatest(here, F.struct(F.col("last.turn"), (F.col("last.step") + 1).alias("step"))))), "placed-calls")
        if new.isEmpty():
            break
        done, waiting = done.unionByName(new), stored(waiting.join(new, ID, "left_anti"), "waiting-calls")
    return done


def format_tool_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One canonical JSON line per message, with its place in the conversation.

    ``messages`` has conv_id, turn, role, text, call_id, tool and arguments (JSON); a call
    names a tool, its result has role "tool" and the same call_id.  ``tools`` has name and
    schema (JSON).  Returns conv_id, at_turn, at_step, turn, problem and line; a conversation
    reads in the order of at_turn, at_step, turn.  ``problem`` is null, or one of: faulty
    arguments, unknown tool, no result, no call, repeated call, repeated result, and needs a
    result that never comes.  Such messages stay at their own turn.  Repeated rows stay; the
    earliest of several calls or results with one id counts.
    """
    rows = messages.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments")
    is_call, is_result = F.col("tool").isNotNull(), F.coalesce(F.col("role") == "tool", F.lit(False))
    calls = rows.filter(is_call & ~is_result).groupBy(*ID).agg(F.min(F.struct("turn", "arguments")).alias("first"))
    results = rows.filter(is_result).groupBy(*ID).agg(F.min("turn").alias("result_turn"))
    needs = F.array_distinct(F.regexp_extract_all(F.coalesce("first.arguments", F.lit("")), F.lit(REFERENCE), F.lit(1)))
    linked = stored(calls.join(results, ID, "full").select(
        *ID, F.col("first.turn").alias("turn"), "result_turn", needs.alias("needs")), "linked-calls")
    places = linked.withColumnRenamed("turn", "call_turn").drop("needs").join(
        _placed(linked.filter("turn is not null")), ID, "left")
    schemas = tools.groupBy(F.col("name").alias("tool")).agg(F.min("schema").alias("schema"))
    found = rows.join(places, ID, "left").join(schemas, "tool", "left").withColumn(
        "written", written.asNondeterministic()("role", "text", "call_id", "tool", "arguments", "schema"))
    place = F.when(is_result, F.col("result_at")).when(is_call, F.col("at"))
    own_turn = F.when(is_result, F.col("result_turn")).otherwise(F.col("call_turn"))
    place = F.when(F.col("turn").eqNullSafe(own_turn), place)
    problem = (
        F.when(is_result & F.col("call_turn").isNull(), "no call")
        .when(is_result & (F.col("turn") > F.col("result_turn")), "repeated result")
        .when(is_call & ~is_result & (F.col("turn") > F.col("call_turn")), "repeated call")
        .when(is_call & F.col("written.fault").isNotNull(), F.col("written.fault"))
        .when((is_call | is_result) & F.col("at").isNull(), "needs a result that never comes")
        .when(is_call & F.col("result_turn").isNull(), "no result"))
    return found.select("conv_id", F.coalesce(place["turn"], "turn").alias("at_turn"), F.coalesce(place["step"], F.lit(0)).alias("at_step"),
                        "turn", problem.alias("problem"), F.col("written.line").alias("line"))
