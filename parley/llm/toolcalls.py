"""Tool calls in chats: links calls with results, orders both, checks arguments, writes canonical JSON.

Calls and results are joined by conversation and identifier. A result depends on its
call, and a call may depend on another one. Each message takes the latest turn on its
chain of dependencies as its place, found by doubling steps along the chain, so a
conversation of any length is ordered without being gathered in one task.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.blocks import small_batches
from parley.session import materialize

JSON_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def schema_errors(value, schema: dict, path: str = "$") -> list[str]:
    """What is wrong with a JSON value under a schema with type, enum, properties, required, items and additionalProperties."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    fits = lambda k: isinstance(value, JSON_TYPES[k]) and (k in ("boolean",) or not isinstance(value, bool))
    if kinds and not any(fits(k) for k in kinds):
        return [f"{path}: not of type {' or '.join(kinds)}"]
    errors = [f"{path}: not among the allowed values"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{path}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k in sorted(value):
            if k in known:
                errors += schema_errors(value[k], known[k], f"{path}.{k}")
            elif schema.get("additionalProperties", True) is False:
                errors.append(f"{path}.{k}: unknown")
    if isinstance(value, list) and "items" in schema:
        errors += [e for i, x in enumerate(value) for e in schema_errors(x, schema["items"], f"{path}[{i}]")]
    return errors


def canonical_json(value) -> str:
    """JSON with sorted keys, no spaces and plain Unicode: equal values give equal text."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def order_messages(nodes: DataFrame) -> DataFrame:
    """Adds ``place`` and ``depth`` to ``node, parent, turn``; sorting by place, depth and turn puts parents first.

    Each round doubles the stretch of the chain that a message has seen. Messages
    on a circle, or behind one, never reach an end: their depth is null.
    """
    known = nodes.select(F.col("node").alias("parent"))
    state = materialize(nodes.join(known.withColumn("there", F.lit(True)), "parent", "left")
                        .select("node", F.when(F.col("there"), F.col("parent")).alias("up"), F.col("turn").alias("place"), F.when(F.col("there"), 1).otherwise(0).cast("long").alias("depth")))
    rounds = max(state.count(), 1).bit_length()
    for _ in range(rounds):
        if state.where("up IS NOT NULL").isEmpty():
            break
        above = state.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("place").alias("place_up"), F.col("depth").alias("depth_up"))
        state = materialize(state.join(above, "up", "left").select("node", F.col("next").alias("up"), F.greatest("place", "place_up").alias("place"), (F.col("depth") + F.coalesce("depth_up", F.lit(0))).alias("depth")))
    return state.select("node", "place", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each tool message: linked, ordered, checked and written as canonical JSON.

    ``messages`` has ``conv_id, turn, kind`` (call or result) ``, call_id, parent_id``
    (a call that must come first, or null) ``, name, body`` (a call's arguments as
    JSON, or a result's text). Returns ``conv_id, turn, kind, call_id, place, depth,
    linked, errors, message``. Sort a conversation by place, depth and turn.

    If a conversation uses an identifier again, the call with the earliest turn owns
    it (equal turns: the smaller body), and later calls are marked as repeated. A call without
    result, or a result without call, is not linked. Null identifiers link nothing.
    Arguments that are no JSON, unknown tools and circular dependencies are errors.
    Other columns are not read.
    """
    small_batches(messages.sparkSession)
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "kind", F.col("call_id").cast("string").alias("call_id"), F.col("parent_id").cast("string").alias("parent_id"), "name", "body")
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
    usable = rows.where("call_id IS NOT NULL AND conv_id IS NOT NULL")
    owner = (usable.where("kind = 'call'").groupBy("conv_id", "call_id")
             .agg(F.min(F.struct(F.coalesce("turn", F.lit(0)).alias("turn"), F.coalesce("body", F.lit("")).alias("body"), "row", "name")).alias("own"))
             .select("conv_id", "call_id", F.col("own.row").alias("owner"), F.col("own.name").alias("tool")))
    answered = usable.where("kind = 'result'").select("conv_id", "call_id").distinct().withColumn("answered", F.lit(True))
    parents = owner.select("conv_id", F.col("call_id").alias("parent_id"), F.col("owner").alias("parent_row"))
    joined = materialize(rows.join(owner, ["conv_id", "call_id"], "left").join(answered, ["conv_id", "call_id"], "left").join(parents, ["conv_id", "parent_id"], "left"))
    call = F.col("kind") == "call"
    nodes = joined.select(F.col("row").alias("node"), F.when(call, F.col("parent_row")).otherwise(F.col("owner")).alias("parent"), F.coalesce("turn", F.lit(0)).alias("turn"))
    ordered = joined.join(order_messages(nodes).withColumnRenamed("node", "row"), "row")
    ordered = ordered.select("conv_id", "turn", "kind", "call_id", "parent_id", F.coalesce("name", "tool").alias("name"), "body", "place", "depth",
                             F.coalesce(F.when(call, F.col("answered") & (F.col("owner") == F.col("row"))).otherwise(F.col("owner").isNotNull()), F.lit(False)).alias("linked"),
                             F.coalesce(call & (F.col("owner") != F.col("row")), F.lit(False)).alias("repeated"))
    conv_type = dict(ordered.dtypes)["conv_id"]

    def write(batches):
        for batch in batches:
            errors, written = [], []
            for row in batch.to_pylist():
                wrong = ["identifier is used again"] if row["repeated"] else []
                wrong += ["circular dependency"] if row["depth"] is None else []
                message = {"id": row["call_id"], "name": row["name"], "type": row["kind"]}
                if row["kind"] == "call":
                    try:
                        message["arguments"] = json.loads(row["body"] or "")
                        wrong += schema_errors(message["arguments"], schemas[row["name"]]) if row["name"] in schemas else ["unknown tool"]
                    except (ValueError, RecursionError):
                        message["arguments"] = row["body"]
                        wrong.append("arguments are not JSON")
                    if row["parent_id"] is not None:
                        message["after"] = row["parent_id"]
                else:
                    message["content"] = row["body"]
                errors.append(wrong)
                written.append(canonical_json(message))
            columns = [batch.column(c) for c in ("conv_id", "turn", "kind", "call_id", "place", "depth", "linked")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(errors, pa.list_(pa.string())), pa.array(written, pa.string())],
                                             ["conv_id", "turn", "kind", "call_id", "place", "depth", "linked", "errors", "message"])

    return ordered.mapInArrow(write, f"conv_id {conv_type}, turn long, kind string, call_id string, place long, depth long, linked boolean, errors array<string>, message string")
