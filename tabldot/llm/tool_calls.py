"""Tool calls of chats, linked to their results, checked, ordered and written as canonical JSON.

Calls and results meet in a hash join on conversation and call id. A call may name the
call it follows; how deep a call stands in such a chain is found by doubling: in every
round each call looks up what its furthest known predecessor knows, so a chain of n calls
takes log n joins and no conversation is gathered in one task.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabldot.session import ship_package, work_dir

_TYPES = {
    "object": dict,
    "array": list,
    "string": str,
    "boolean": bool,
    "number": (int, float),
    "integer": int,
    "null": type(None),
}


# Schema keywords that say nothing about which values are valid.
_NOTES = {"title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly", "format", "$schema", "$id", "$comment"}
_HALF_PAIR = re.compile("[\ud800-\udfff]")


def _writable(text: str) -> str:
    """Halves of surrogate pairs, which no UTF-8 text can hold, as JSON escapes."""
    return _HALF_PAIR.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical(value: object) -> str:
    """JSON with sorted keys and no blanks, so that equal values are equal texts."""
    return _writable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def _is(value: object, kind: str) -> bool:
    if kind == "integer" and isinstance(value, float):
        return value.is_integer()
    return isinstance(value, _TYPES[kind]) and not (isinstance(value, bool) and kind in ("number", "integer"))


def problems(value: object, schema: dict | bool, at: str = "$") -> list[str]:
    """What in ``value`` breaks the JSON schema. Keywords that can't be checked are reported as well."""
    if isinstance(schema, bool):
        return [] if schema else [f"{at}: not allowed"]
    if not isinstance(schema, dict):
        return [f"{at}: the schema is not valid"]
    found, known = [], [k for k in _CHECKS if k in schema]
    for keyword in [*known, *(k for k in sorted(schema) if k not in _CHECKS)]:
        rule = schema[keyword]
        if keyword in _NOTES or keyword in ("properties", "additionalProperties") and not isinstance(value, dict):
            continue
        check = _CHECKS.get(keyword)
        if check is None:
            found.append(f"{at}: schema keyword {keyword} is not supported")
            continue
        try:
            new = check(value, rule, schema, at)
        except (TypeError, ValueError, AttributeError, KeyError, re.error):
            new = [f"{at}: the schema's {keyword} is not valid"]
        if keyword == "type" and new:
            return new
        found += new
    return found


def _if(wrong: bool, at: str, text: str) -> list[str]:
    return [f"{at}: {text}"] if wrong else []


def _number(value: object) -> bool:
    return _is(value, "number")


def _kinds(value, rule, schema, at):
    kinds = [rule] if isinstance(rule, str) else list(rule)
    return _if(not any([_is(value, k) for k in kinds]), at, f"not of type {' or '.join(kinds)}")


def _members(value, rule, schema, at):
    return [p for k in sorted(value) if k in rule for p in problems(value[k], rule[k], f"{at}.{k}")]


def _others(value, rule, schema, at):
    unknown = [k for k in sorted(value) if k not in schema.get("properties", {})]
    return [f"{at}.{k}: unknown" for k in unknown] if rule is False else [p for k in unknown for p in problems(value[k], rule, f"{at}.{k}")]


def _options(value, rule, at):
    return [not problems(value, option, at) for option in rule]


_CHECKS = {
    "type": _kinds,
    "enum": lambda v, rule, s, at: _if(canonical(v) not in [canonical(x) for x in rule], at, "not one of the values allowed"),
    "const": lambda v, rule, s, at: _if(canonical(v) != canonical(rule), at, "not the value required"),
    "minimum": lambda v, rule, s, at: _if(_number(v) and v < rule, at, "out of range"),
    "maximum": lambda v, rule, s, at: _if(_number(v) and v > rule, at, "out of range"),
    "exclusiveMinimum": lambda v, rule, s, at: _if(_number(v) and v <= rule, at, "out of range"),
    "exclusiveMaximum": lambda v, rule, s, at: _if(_number(v) and v >= rule, at, "out of range"),
    "minLength": lambda v, rule, s, at: _if(isinstance(v, str) and len(v) < rule, at, "too short"),
    "maxLength": lambda v, rule, s, at: _if(isinstance(v, str) and len(v) > rule, at, "too long"),
    "pattern": lambda v, rule, s, at: _if(isinstance(v, str) and not re.search(rule, v), at, "does not fit the pattern"),
    "required": lambda v, rule, s, at: [f"{at}.{k}: missing" for k in rule if isinstance(v, dict) and k not in v],
    "properties": _members,
    "additionalProperties": _others,
    "items": lambda v, rule, s, at: [p for i, x in enumerate(v) for p in problems(x, rule, f"{at}[{i}]")] if isinstance(v, list) else [],
    "minItems": lambda v, rule, s, at: _if(isinstance(v, list) and len(v) < rule, at, "too few items"),
    "maxItems": lambda v, rule, s, at: _if(isinstance(v, list) and len(v) > rule, at, "too many items"),
    "allOf": lambda v, rule, s, at: [p for option in rule for p in problems(v, option, at)],
    "anyOf": lambda v, rule, s, at: _if(not any(_options(v, rule, at)), at, "fits none of the options"),
    "oneOf": lambda v, rule, s, at: _if(sum(_options(v, rule, at)) != 1, at, "does not fit exactly one option"),
    "not": lambda v, rule, s, at: _if(not problems(v, rule, at), at, "not allowed"),
}


def _finite(text: str) -> float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError("JSON has no such number")
    return number


def _parsed(text: str | None) -> tuple[object, str | None]:
    """The value of a JSON text, or the text itself and why it has none."""
    try:
        value = json.loads(text or "", parse_constant=_finite, parse_float=_finite)
        canonical(value)  # nested too deeply to write is too deep to read
        return value, None
    except ValueError:
        return text, "not JSON"
    except RecursionError:
        return text, "nested too deeply"


def _serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        found, lines = [], []
        for row in rows.to_pylist():
            arguments, wrong_arguments = _parsed(row["arguments"])
            schema, wrong_schema = _parsed(row["parameters"])
            wrong = list(row["problems"])
            if row["has_call"]:
                if wrong_arguments:
                    wrong.append(f"arguments are {wrong_arguments}")
                if row["parameters"] is None or wrong_schema or not isinstance(schema, (dict, bool)):
                    wrong.append("unknown tool")
                elif not wrong_arguments:
                    try:
                        wrong += map(_writable, problems(arguments, schema))
                    except RecursionError:
                        wrong.append("arguments are nested too deeply")
                        arguments = row["arguments"]
            line = {"id": row["call_id"], "name": row["name"], "arguments": arguments, "result": row["content"]}
            found.append(wrong)
            lines.append(canonical(line))
        kept = rows.select(["conv_id", "call_id", "step"])
        yield kept.append_column("problems", pa.array(found, pa.list_(pa.string()))).append_column(
            "json", pa.array(lines, pa.string())
        )


def _steps(spark: SparkSession, calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): how many calls stand before each; null on or behind a circle."""
    folder = work_dir(spark, "steps")
    ids = calls.select("conv_id", F.col("call_id").alias("up"), F.lit(True).alias("exists"))
    # A call that follows an unknown one comes first itself.
    state = calls.select("conv_id", "call_id", F.col("after_id").alias("up")).join(ids, ["conv_id", "up"], "left").select(
        "conv_id", "call_id", F.expr("if(exists, up, null)").alias("up"), F.expr("if(exists, 1L, 0L)").alias("step")
    )
    before, turn = None, 0
    while True:
        state.write.parquet(f"{folder}/{turn}")
        state = spark.read.parquet(f"{folder}/{turn}")
        open_ = state.where("up is not null").count()
        # Every round ends the chains up to twice as long; if none ended, only circles are left.
        if open_ in (0, before):
            return state.select("conv_id", "call_id", F.expr("if(up is null, step, null)").alias("step"))
        before, turn = open_, turn + 1
        above = state.select(
            "conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("step").alias("more")
        )
        state = state.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "call_id", F.col("next").alias("up"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")
        )


def link_tool_calls(spark: SparkSession, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """(conv_id, call_id, step, problems, json), one row for each call or result id of a conversation.

    ``calls`` has (conv_id, turn, call_id, after_id, name, arguments), ``results`` (conv_id, turn,
    call_id, content) and ``tools`` (name, parameters), the latter a JSON schema. Within a
    conversation, calls sorted by ``step`` follow those they depend on. ``json`` holds the
    call's id, name, arguments and result.

    ``problems`` says what is wrong: arguments that break the schema, aren't JSON or are nested too deeply (then they stay text), schema keywords
    that can't be checked, an unknown
    tool, a call without a result or the reverse, an id used by different calls or results (the
    earliest counts), and calls that wait for each other, which have no step. Exact repeats
    count once. Rows with a null id are told apart by their content and never linked. Rows with
    a null conv_id belong to one nameless conversation. Other columns are ignored.
    """
    ship_package(spark)

    def one_per_id(rows: DataFrame, fields: list[str], count: str) -> DataFrame:
        text = [F.col(c).cast("string").alias(c) for c in fields]
        unnamed = F.concat(F.lit(f"?{count}-"), F.hex(F.xxhash64("turn", *text)))
        return (
            rows.select(
                F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv_id"),
                F.coalesce(F.col("call_id").cast("string"), unnamed).alias("call_id"),
                F.struct("turn", *text).alias("row"),
            )
            .groupBy("conv_id", "call_id")
            .agg(F.min("row").alias("row"), F.min(F.xxhash64("row")).alias("a"), F.max(F.xxhash64("row")).alias("b"))
            .select("conv_id", "call_id", *[F.col(f"row.{c}") for c in fields], (F.col("a") != F.col("b")).alias(count))
        )

    own = one_per_id(calls, ["after_id", "name", "arguments"], "calls")
    answers = one_per_id(results, ["content"], "results")
    schemas = tools.groupBy("name").agg(F.min("parameters").alias("parameters"))
    linked = (
        own.withColumn("has_call", F.lit(True))
        .join(answers.withColumn("has_result", F.lit(True)), ["conv_id", "call_id"], "full")
        .join(_steps(spark, own), ["conv_id", "call_id"], "left")
        .join(schemas, "name", "left")
        .withColumn("has_call", F.coalesce("has_call", F.lit(False)))
    )
    wrong = F.array(
        F.when(~F.col("has_call"), "no call"),
        F.when(F.col("has_result").isNull(), "no result"),
        F.when(F.col("calls"), "different calls share the id"),
        F.when(F.col("results"), "different results share the id"),
        F.when(F.col("has_call") & F.col("step").isNull(), "waits for itself"),
    )
    return linked.select(
        "conv_id", "call_id", "step", "has_call", "name", "arguments", "content", "parameters",
        F.array_compact(wrong).alias("problems"),
    ).mapInArrow(_serialise, "conv_id string, call_id string, step long, problems array<string>, json string")
