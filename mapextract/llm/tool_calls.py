"""Linking tool calls to their results for chat training data."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapextract.sources.storage import store_and_reread

TYPES = {
    "string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None),
}


def is_type(value, kind: str) -> bool:
    """Whether a JSON value has a schema type. A number without a fraction is an integer however it is written."""
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, TYPES[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


def same(a, b) -> bool:
    """Whether two JSON values are equal: 1 and 1.0 are, 1 and true are not."""
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(same, a, b))
    return isinstance(a, bool) == isinstance(b, bool) and a == b


def fault(value, schema: dict, at: str = "$") -> str | None:
    """The first way in which a value breaks its schema: type (one or a list), enum, required, properties, items."""
    kinds = schema.get("type") or []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(is_type(value, kind) for kind in kinds):
        return f"{at} is not of type {' or '.join(kinds)}"
    if "enum" in schema and not any(same(value, allowed) for allowed in schema["enum"]):
        return f"{at} is not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{at}.{name} is missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties", True) is False:
                return f"{at}.{name} is unknown"
            if name in known and (found := fault(value[name], known[name], f"{at}.{name}")):
                return found
    if isinstance(value, list) and "items" in schema:
        return next((found for i, v in enumerate(value) if (found := fault(v, schema["items"], f"{at}[{i}]"))), None)
    return None


def canonical(value) -> str:
    """JSON with sorted keys and no spaces, the same for equal values. Half of a character pair, which no text can hold, is an error."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    text.encode()
    return text


def references(value) -> set[str]:
    """The calls whose results a value asks for, as {"$result": id} anywhere inside."""
    if isinstance(value, dict):
        own = {value["$result"]} if isinstance(value.get("$result"), str) else set()
        return own.union(*map(references, value.values()))
    return set().union(*map(references, value)) if isinstance(value, list) else set()


def _checked(schemas: dict[str, dict]):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, faults, needs = [], [], []
            for name, arguments in zip(batch["name"].to_pylist(), batch["arguments"].to_pylist()):
                text, need = None, []
                try:
                    value = json.loads(arguments or "")
                    text, need = canonical(value), sorted(references(value))
                    wrong = fault(value, schemas[name]) if name in schemas else "unknown tool"
                except UnicodeEncodeError:
                    wrong = "arguments hold half a character"
                except (ValueError, RecursionError):
                    text, need, wrong = None, [], "arguments are not JSON"
                texts.append(text)
                needs.append(need)
                faults.append(wrong)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[c] for c in ("conv_id", "turn", "call_id", "name")),
                    pa.array(texts, pa.string()), pa.array(faults, pa.string()), pa.array(needs, pa.list_(pa.string())),
                ],
                ["conv_id", "turn", "call_id", "name", "arguments", "fault", "needs"],
            )

    return check


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Every call and every result, joined by conversation and call id, in an order that can be replayed.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON text); ``results`` has
    conv_id, call_id and content. ``step`` is 0 for calls that need no other result, and
    otherwise one more than the latest call that they need; so (step, turn, call_id)
    orders a conversation. Each round places the next step's calls of all conversations.

    ``status`` is ok, or the first that holds of: repeated call, no call (for a result), what is
    wrong with the arguments, needs an unknown call, circular (also of what needs such a call),
    no result. Only the first of repeated calls is linked, by turn and arguments; of repeated results, the least by
    content. Null ids match nothing. ``record`` is the canonical JSON of the linked pair.

    Returns conv_id, step, turn, call_id, status, record.
    """
    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("call_id"), F.col("name"), F.col("arguments")]
    checked = calls.select(*columns).mapInArrow(
        _checked(schemas),
        "conv_id long, turn long, call_id string, name string, arguments string, fault string, needs array<string>",
    )
    checked = store_and_reread(checked.withColumn("row", F.monotonically_increasing_id()))
    key = ["conv_id", "call_id"]
    first = (
        checked.where("conv_id IS NOT NULL AND call_id IS NOT NULL")
        .groupBy(*key)
        .agg(F.min(F.struct("turn", "arguments", "name", "row")).getField("row").alias("row"))
    )
    own = store_and_reread(checked.join(first.select("row"), "row"))
    needs = own.select("conv_id", "call_id", F.explode("needs").alias("need"))
    known = own.select("conv_id", F.col("call_id").alias("need"), F.lit(True).alias("known"))
    needs = store_and_reread(needs.join(known, ["conv_id", "need"], "left"))
    lost = needs.where("known IS NULL").select(*key).distinct().withColumn("lost", F.lit(True))
    # Calls leave `open` once all that they need is placed.
    open_needs = needs.where("known")
    placed = own.join(open_needs.select(*key).distinct(), key, "left_anti").select(*key, F.lit(0).alias("step"))
    placed = store_and_reread(placed)
    steps, step = placed, 0
    while not open_needs.isEmpty() and not placed.isEmpty():
        step += 1
        done = placed.select("conv_id", F.col("call_id").alias("need"))
        left = store_and_reread(open_needs.join(done, ["conv_id", "need"], "left_anti"))
        placed = store_and_reread(
            open_needs.select(*key).distinct().join(left.select(*key).distinct(), key, "left_anti").withColumn("step", F.lit(step))
        )
        steps, open_needs = steps.union(placed), left
    answers = (
        results.select(F.col("conv_id").cast("long").alias("conv_id"), "call_id", "content")
        .groupBy(*key)
        .agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    )
    linked = (
        own.join(steps, key, "left").join(lost, key, "left").join(answers, key, "full")
        .withColumn(
            "status",
            F.when(F.col("row").isNull(), "no call")
            .when(F.col("fault").isNotNull(), F.col("fault"))
            .when(F.col("lost"), "needs an unknown call")
            .when(F.col("step").isNull(), "circular")
            .when(F.col("answered").isNull(), "no result")
            .otherwise("ok"),
        )
    )
    again = checked.join(own.select("row"), "row", "left_anti").withColumns(
        {"step": F.lit(None).cast("int"), "content": F.lit(None).cast("string"),
         "status": F.when(F.col("conv_id").isNull() | F.col("call_id").isNull(), "no id").otherwise("repeated call")}
    )
    out = ["conv_id", "step", "turn", "call_id", "status", "name", "arguments", "content"]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for row in batch.to_pylist():
                arguments = json.loads(row["arguments"]) if row["arguments"] else None
                texts.append(canonical({"id": row["call_id"], "name": row["name"], "arguments": arguments, "result": row["content"]}))
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(texts, pa.string())], [*out[:5], "record"])

    return linked.select(*out).union(again.select(*out)).mapInArrow(
        records, "conv_id long, step int, turn long, call_id string, status string, record string"
    )
