"""Format tool-calling conversations as canonical JSON using only built-in Spark functions.

Calls and results are hash-joined by ID, ordered so that every call follows the results it depends
on, and validated against the tool schemas. A conversation is never collected into one partition,
so it can be arbitrarily long, and its text is shuffled only once.

A message has ``conv_id``, ``turn``, ``role`` and ``text``, and optionally:

- ``tool_calls``, a JSON array of objects with ``id``, ``name``, ``arguments`` (an object or a
  JSON-encoded object) and an optional ``depends_on``, the IDs of calls in the same or earlier turns;
- ``tool_call_id``, on a message with role ``tool``, identifying the call it responds to.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import stored
from tillhouse.llm.json_schema import find_violations
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.operators.ordering import RunningAggregate, with_preceding_aggregates

# Role order for breaking ties within a turn. Unlisted roles sort last.
_ROLES = ["system", "user", "assistant", "tool"]
_CALL_SCHEMA = (
    "struct<id: string, name: string, arguments: string, depends_on: array<string>>"
)
_CALL_JOIN_KEYS = ["conv_id", "call_id"]


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return ``(conv_id, position, turn, kind, faults, json)`` for each message, call and result.

    ``tools`` maps each tool's name to the JSON Schema of its arguments. ``position`` is zero-based
    within each conversation: a message, then its calls in topological order, each immediately
    followed by its result. ``json`` has sorted keys at every level, no spaces and no null fields.

    Only exact duplicate rows are dropped. Null text is treated as empty, null turns sort last, and
    rows with a null ``conv_id`` form one conversation. Extra columns of any name are ignored, and
    empty input returns no rows. Validation errors are reported in ``faults``:

    - messages: ``malformed_calls``;
    - calls: ``missing_id``, ``repeated_id`` (the ID resolves to the first call), ``no_result``,
      ``unknown_tool``, ``malformed_arguments``, each schema violation, ``cycle`` (the call is in or
      downstream of a cycle, and sorts last in its message) and ``unmet_dependency`` (it depends on
      a missing or later call);
    - results: ``no_call`` (the result stays at its own turn) and ``repeated_result``.
    """
    messages = _normalize_messages(messages)
    metadata = stored(messages.drop("text").distinct())
    calls = stored(_extract_calls(metadata, tools))
    results = metadata.filter(F.col("role") == "tool").select(
        "conv_id",
        F.col("tool_call_id").alias("call_id"),
        "origin",
        _entry_sort_key().alias("place"),
    )
    links = stored(_build_call_links(calls, results)).hint("shuffle_hash")
    entries = union_all(
        [
            _build_message_entries(metadata),
            _build_call_entries(calls, links),
            _build_result_entries(results, links),
        ]
    )

    # Calls have no text, so they skip this join. This avoids a hot key for a message with many calls.
    entries = _assign_positions(stored(entries)).withColumn(
        "digest", F.col("origin.digest")
    )
    is_call = F.col("kind") == "call"
    contents = (
        messages.select("origin.digest", "role", "text")
        .repartition("digest")
        .distinct()
    )
    text_entries = entries.filter(~is_call).join(contents, "digest")
    return union_all(
        [text_entries.withColumn("json", _message_json()), entries.filter(is_call)]
    ).select("conv_id", "position", "origin.turn", "kind", "faults", "json")


def build_transcripts(entries: DataFrame, part_entries: int = 256) -> DataFrame:
    """Chunk linked entries into bounded JSON arrays, returning ``(conv_id, part, n_faults, json)``."""
    sorted_json = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    part = F.call_function("div", F.col("position"), F.lit(part_entries)).alias("part")
    return entries.groupBy("conv_id", part).agg(
        F.sum(F.size("faults")).alias("n_faults"),
        F.concat(F.lit("["), F.array_join(sorted_json, ","), F.lit("]")).alias("json"),
    )


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Normalize the message columns and add ``origin``, a content-based identifier and sort key."""
    optional_columns = {
        name: (F.col(name) if name in messages.columns else F.lit(None))
        .cast("string")
        .alias(name)
        for name in ("tool_calls", "tool_call_id")
    }
    text = F.coalesce("text", F.lit("")).alias("text")
    messages = messages.select(
        "conv_id", "turn", "role", text, *optional_columns.values()
    )
    role_rank = F.nullif(F.array_position(F.lit(_ROLES), F.col("role")), F.lit(0))
    digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    origin = F.struct(
        F.isnull("turn").alias("lacks_turn"),
        "turn",
        F.coalesce(role_rank, F.lit(len(_ROLES) + 1)).alias("rank"),
        F.coalesce(F.substring(digest, 1, 16), F.lit(b"")).alias("digest"),
    )
    return messages.withColumn("origin", origin).drop("turn")


def _entry_sort_key(step: Column | None = None) -> Column:
    """Build the sort key for a message, or for the call at index ``step`` within that message."""
    return F.struct("origin", (F.lit(-1) if step is None else step).alias("step"))


def _collect_faults(**conditions: Column) -> Column:
    return F.array_compact(
        F.array([F.when(condition, name) for name, condition in conditions.items()])
    )


def _parse_tool_calls() -> Column:
    return F.try_parse_json("tool_calls").try_cast(f"array<{_CALL_SCHEMA}>")


def _to_canonical_json(**fields: Column) -> Column:
    sorted_struct = F.struct([fields[name].alias(name) for name in sorted(fields)])
    return F.to_json(sorted_struct, {"ignoreNullFields": "true"})


def _sort_calls_topologically(calls: Column) -> Column:
    """Sort one message's calls with Kahn's algorithm.

    Returns a struct with the sorted calls in ``placed`` and the unresolved calls in ``open``. Calls
    that become ready together keep their input order. Dependencies on earlier turns are ignored
    because those turns already sort first.
    """

    def place_ready_calls(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return F.coalesce(
                F.arrays_overlap(call.depends_on, state.open.id), F.lit(False)
            )

        ready = F.filter(state.open, lambda call: ~is_blocked(call))
        next_state = F.struct(
            F.concat(state.placed, ready).alias("placed"),
            F.filter(state.open, is_blocked).alias("open"),
            F.size(state.open).alias("open_before"),
        )
        return F.when(F.size(state.open) == state.open_before, state).otherwise(
            next_state
        )

    empty_calls = F.array().cast(f"array<{_CALL_SCHEMA}>")
    initial_state = F.struct(
        empty_calls.alias("placed"), calls.alias("open"), F.lit(-1).alias("open_before")
    )
    return F.aggregate(calls, initial_state, place_ready_calls)


def _extract_calls(metadata: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per call with its sort key, JSON and the faults detectable without a join."""
    call = F.col("call")
    step = F.col("step")
    arguments = F.col("arguments")
    violations = F.array(F.lit("unknown_tool"))
    for name, schema in tools.items():
        violations = F.when(
            call["name"] == name, find_violations(arguments, schema)
        ).otherwise(violations)
    faults = F.concat(
        _collect_faults(missing_id=call.id.isNull(), cycle=step >= F.col("n_placed")),
        F.when(arguments.isNull(), F.array(F.lit("malformed_arguments"))).otherwise(
            violations
        ),
    )
    dependencies = F.array_sort(F.array_distinct(F.array_compact(call.depends_on)))
    json = _to_canonical_json(
        arguments=F.coalesce(arguments, call.arguments.cast("variant")),
        depends_on=F.when(F.array_size(dependencies) > 0, dependencies),
        id=call.id,
        name=call["name"],
        role=F.lit("tool_call"),
    )
    return (
        metadata.filter(F.isnotnull("tool_calls"))
        .select(
            "conv_id",
            "origin",
            F.inline(F.array(_sort_calls_topologically(_parse_tool_calls()))),
        )
        .select(
            "conv_id",
            "origin",
            F.size("placed").alias("n_placed"),
            F.concat("placed", "open").alias("calls"),
        )
        .select(
            "conv_id", "origin", "n_placed", F.posexplode("calls").alias("step", "call")
        )
        .withColumn(
            "arguments", F.try_parse_json(F.coalesce(call.arguments, F.lit("{}")))
        )
        .select(
            "conv_id",
            call.id,
            "origin",
            _entry_sort_key(step),
            dependencies,
            faults,
            json,
        )
        .toDF("conv_id", "call_id", "origin", "place", "needs", "faults", "json")
    )


def _build_call_links(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the sort keys of the first call and first result per conversation and call ID.

    Aggregating to one row per join key prevents fan-out when an ID is reused.
    """
    sources = {"first_call": calls, "first_result": results}
    sort_keys = union_all(
        df.select(*_CALL_JOIN_KEYS, F.col("place").alias(name))
        for name, df in sources.items()
    )
    with_call_id = sort_keys.filter(F.isnotnull("call_id"))
    return with_call_id.groupBy(_CALL_JOIN_KEYS).agg(
        *(F.min(name).alias(name) for name in sources)
    )


def _build_message_entries(metadata: DataFrame) -> DataFrame:
    is_malformed = (F.trim("tool_calls") != "") & _parse_tool_calls().isNull()
    return metadata.filter(~F.col("role").eqNullSafe("tool")).select(
        "conv_id",
        "origin",
        _entry_sort_key().alias("place"),
        F.lit("message").alias("kind"),
        _collect_faults(malformed_calls=is_malformed).alias("faults"),
    )


def _build_call_entries(calls: DataFrame, links: DataFrame) -> DataFrame:
    dependencies = calls.select("conv_id", "place", F.explode("needs").alias("call_id"))
    is_met = F.coalesce(
        F.col("first_call.origin") <= F.col("place.origin"), F.lit(False)
    )
    unmet = join_lookup(dependencies, links, _CALL_JOIN_KEYS, "left").filter(~is_met)
    unmet = unmet.select("place", F.lit(True).alias("is_unmet")).distinct()
    is_first_call = F.col("first_call") == F.col("place")
    link_faults = _collect_faults(
        repeated_id=~is_first_call,
        no_result=is_first_call & F.isnull("first_result"),
        unmet_dependency=F.col("is_unmet"),
    )
    return (
        join_lookup(calls, links, _CALL_JOIN_KEYS, "left")
        .join(unmet, "place", "left")
        .withColumns({"kind": F.lit("call"), "faults": F.concat("faults", link_faults)})
        .select("conv_id", "origin", "place", "kind", "faults", "json")
    )


def _build_result_entries(results: DataFrame, links: DataFrame) -> DataFrame:
    faults = _collect_faults(
        no_call=F.isnull("first_call"),
        repeated_result=F.col("first_result") != F.col("place"),
    )
    return join_lookup(results, links, _CALL_JOIN_KEYS, "left").select(
        "conv_id",
        "call_id",
        "origin",
        F.coalesce("first_call", "place").alias("place"),
        F.lit("result").alias("kind"),
        faults.alias("faults"),
    )


def _assign_positions(entries: DataFrame) -> DataFrame:
    """Number entries globally across range partitions, then subtract each conversation's offset."""
    order_by = ["conv_id", "place", F.col("kind") == "result", "origin"]
    indexed = with_preceding_aggregates(
        entries.withColumn("one", F.lit(1)),
        order_by,
        nth=RunningAggregate(F.sum, "one"),
    )
    indexed = stored(indexed.fillna(0, "nth"))
    conv_offsets = indexed.groupBy("conv_id").agg(F.min("nth").alias("start"))
    with_offsets = join_lookup(indexed, conv_offsets, ["conv_id"])
    return with_offsets.withColumn("position", F.col("nth") - F.col("start"))


def _message_json() -> Column:
    """Serialize a message, embedding valid JSON tool results as JSON and other text as a string."""
    parsed_result = F.when(F.col("kind") == "result", F.try_parse_json("text"))
    return _to_canonical_json(
        content=F.coalesce(parsed_result, F.col("text").cast("variant")),
        role=F.col("role"),
        tool_call_id=F.col("call_id"),
    )
