"""Conversations with tool calls as lines of canonical JSON.

Calls and results are joined by their identifier. A call can use an earlier call's
result, by ``{"$result": "<call_id>"}`` in its arguments, and comes after that call.
Every message, call and result is a row with sortable places, so that no
conversation has to fit into one task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

_KINDS = {"string": str, "number": (int, float), "integer": int, "boolean": bool, "object": dict, "array": list, "null": type(None)}
_KEYS = ["conv_id", "call_id"]


def canonical_json(value: object) -> str:
    """One spelling for equal values: sorted keys, no spaces, characters as they are.

    Values that no JSON file can hold, such as NaN, raise a ValueError.
    """
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _parsed(arguments: str | None) -> tuple[object, str | None]:
    """The value of a JSON text; or the text itself and a problem, where it can't be read or written again."""
    try:
        value = json.loads(arguments or "")
        canonical_json(value).encode()  # fails on half a surrogate pair
        return value, None
    except (ValueError, RecursionError):
        return arguments, "arguments: no JSON"


def _fits(value: object, kind: str) -> bool:
    return isinstance(value, _KINDS.get(kind, object)) and not (isinstance(value, bool) and kind in ("number", "integer"))


def schema_problem(value: object, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which a value departs from a JSON schema, or None.

    Known are type (one or a list), enum, required, properties, additionalProperties and items.
    A reference to another call's result fits everywhere.
    """
    if isinstance(value, dict) and list(value) == ["$result"]:
        return None
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_fits(value, kind) for kind in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not one of the allowed values"
    inner: list[tuple[object, dict, str]] = []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        if missing := [k for k in schema.get("required", []) if k not in value]:
            return f"{at}: {missing[0]} is missing"
        if schema.get("additionalProperties") is False and (more := sorted(set(value) - set(known))):
            return f"{at}: {more[0]} is not known"
        inner = [(value[k], s, f"{at}.{k}") for k, s in known.items() if k in value]
    elif isinstance(value, list) and "items" in schema:
        inner = [(v, schema["items"], f"{at}[{k}]") for k, v in enumerate(value)]
    return next((p for v, s, a in inner if (p := schema_problem(v, s, a))), None)


def _needs() -> Column:
    """The calls whose results a call's arguments use."""
    found = F.regexp_extract_all("arguments", F.lit(r'"\$result"\s*:\s*"([^"]*)"'), F.lit(1))
    return F.coalesce(F.array_distinct(found), F.array().cast("array<string>"))


def _early_calls(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, early) of the calls that use the result of a later turn's call."""
    needed = calls.select("conv_id", F.col("call_id").alias("need"), F.col("turn").alias("made"))
    needs = calls.select(*_KEYS, "turn", F.explode(_needs()).alias("need"))
    return needs.join(needed, ["conv_id", "need"]).where("made > turn").select(*_KEYS, F.lit(True).alias("early")).distinct()


def _call_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level) of the calls that can be ordered.

    Level 0 uses no results, and each further level those of lower ones. A call
    that waits for a missing call or for itself has no level.
    """
    calls = calls.select(*_KEYS, _needs().alias("needs"))
    placed = calls.where(F.size("needs") == 0).select(*_KEYS, F.lit(0).alias("level"))
    waiting = stored(calls.where(F.size("needs") > 0), "waiting-calls")
    level = 0
    while not waiting.isEmpty():
        before = placed.select("conv_id", F.col("call_id").alias("need"), F.lit(True).alias("met"))
        met = waiting.select(*_KEYS, "needs", F.explode("needs").alias("need")).join(before, ["conv_id", "need"], "left")
        state = stored(met.groupBy(*_KEYS, "needs").agg(F.count("met").alias("met")), "waiting-calls")
        level += 1
        ready = state.where(F.col("met") == F.size("needs")).select(*_KEYS, F.lit(level).alias("level"))
        if ready.isEmpty():
            break
        placed = stored(placed.unionByName(ready), "placed-calls")
        waiting = state.where(F.col("met") < F.size("needs")).drop("met")
    return placed


def chat_lines(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Every message, call and result as a line of JSON, with its place and any problem.

    ``messages`` has conv_id, turn, role and text, ``calls`` conv_id, turn,
    call_id, tool and arguments (JSON), and ``results`` conv_id, call_id and
    text; ``schemas`` has the JSON schema of each tool's arguments. The lines
    of a conversation are in order by turn, level, call_id and part (0 message,
    1 call, 2 result). ``problem`` says what is wrong: arguments that are no
    JSON or don't fit the schema, an unknown tool, a call without a result, one
    that can't be ordered or uses the result of a later turn, or a result without a call. Calls without an order,
    and results without a call, have a null level or turn and sort first.

    Of calls, or of results, that share an identifier, the first by their
    values stays; those without one are left out. Null texts are empty, and a
    null role is "user".
    """
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    calls = calls.where(named).groupBy(*_KEYS).agg(F.min(F.struct("turn", "tool", "arguments")).alias("call")).select(*_KEYS, "call.*")
    results = results.where(named).groupBy(*_KEYS).agg(F.min(F.coalesce("text", F.lit(""))).alias("result"))
    calls = stored(calls, "calls")
    linked = calls.withColumn("called", F.lit(True)).join(_call_levels(calls), _KEYS, "left")
    linked = linked.join(_early_calls(calls), _KEYS, "left").join(results, _KEYS, "full")
    said = messages.select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("result"))
    rows = said.unionByName(linked, allowMissingColumns=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                lines = [line for row in batch.slice(start, 1000).to_pylist() for line in _lines(row, schemas)]
                yield pa.RecordBatch.from_pylist(lines, _LINE)

    columns = ["conv_id", "turn", "role", "result", "call_id", "tool", "arguments", "called", "level", "early"]
    types = dict(rows.dtypes)
    schema = "conv_id long, turn long, level int, call_id string, part int, problem string, line string"
    longs = [F.col(c).cast("long") if c in ("conv_id", "turn") and types[c] != "bigint" else F.col(c) for c in columns]
    return rows.select(*longs).mapInArrow(write, schema)


_LINE = pa.schema(
    [("conv_id", pa.int64()), ("turn", pa.int64()), ("level", pa.int32()), ("call_id", pa.string()), ("part", pa.int32()), ("problem", pa.string()), ("line", pa.string())]
)


def _lines(row: dict, schemas: dict[str, dict]) -> Iterator[dict]:
    place = {k: row[k] for k in ("conv_id", "turn", "level", "call_id")}
    if row["call_id"] is None:
        yield place | {"part": 0, "problem": None, "line": canonical_json({"role": row["role"], "content": row["result"]})}
        return
    if row["called"]:
        arguments, problem = _parsed(row["arguments"])
        if row["tool"] not in schemas:
            problem = "unknown tool"
        problem = problem or schema_problem(arguments, schemas[row["tool"]])
        if row["early"]:
            problem = problem or "uses the result of a later turn"
        if row["level"] is None:
            problem = problem or "waits for a call that never ends"
        if row["result"] is None:
            problem = problem or "no result"
        call = {"id": row["call_id"], "name": row["tool"], "arguments": arguments}
        yield place | {"part": 1, "problem": problem, "line": canonical_json({"role": "assistant", "tool_call": call})}
    if row["result"] is not None:
        line = canonical_json({"role": "tool", "tool_call_id": row["call_id"], "content": row["result"]})
        yield place | {"part": 2, "problem": None if row["called"] else "no call", "line": line}
