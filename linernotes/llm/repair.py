"""Detect faults in conversations and repair them at minimum cost.

Turns are grouped into *parts* of bounded size. Spark detects faults and applies the edits; the
search in ``repair_search`` receives only two characters per turn. Most conversations fit in one
part and need one shuffle. Longer ones are sorted across tasks, and each part is solved for every
pair of entry and goal states. Those solutions are then combined with bounded fan-in to resolve the
boundary states, so the optimum is the same however a conversation is split.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    get,
    greatest,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    try_subtract,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from linernotes.functions.expressions import let, struct_of
from linernotes.llm import repair_search as search
from linernotes.llm.columns import text_digest, sanitise_text
from linernotes.llm.repair_search import END, START, EditCosts
from linernotes.llm.tasks import map_batches, ship_library
from linernotes.operators.joins import balanced_join
from linernotes.operators.numbering import add_sequential_ids
from linernotes.operators.rows import spread
from linernotes.sources.scratch import materialize, materialize_and_aggregate

FAULT_TYPES = ("blank", "duplicate", "truncated")
REPAIR_METRICS = ("gaps", *FAULT_TYPES, "illegal", "cost")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")
_TRANSITION_COSTS_TYPE = "array<array<long>>"
_SOLUTION_TYPE = "struct<cost:long, audit:string, turns:array<struct<edit:string, at:int, role:string>>>"


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_size: int = 128
) -> DataFrame:
    """Repair ``(conv_id, turn, role, text)`` rows, returning one row per ``part_size`` turns.

    Each row has ``conv_id``, a zero-based ``part`` index, the total ``parts``, the
    ``REPAIR_METRICS``, the ``audit`` (a string of Keep, Rerole, Delete and Insert initials, with
    cost ties broken in ASCII order) and the repaired ``turns`` as ``(role, text, edit, turn)``.

    Only a turn's first matching fault is counted: ``blank``, ``duplicate`` (same role and text as
    an earlier turn) or ``truncated`` (no sentence-ending punctuation). Blank and duplicate turns
    are deleted. ``gaps`` counts missing turn numbers and ``illegal`` invalid role transitions.

    Roles are identified by their initials. Turns are ordered by number (nulls first), then role
    and text, so a repeated row is a duplicate. A null role or text is treated as empty, long text
    is kept in full, and rows with a null id form one conversation. Other columns are ignored.
    Empty input gives empty output.
    """
    if part_size < 2:
        raise ValueError("a part must have room for two turns")
    ship_library(turns.sparkSession)
    keyed_turns = turns.select(
        struct("conv_id").alias("key"),
        col("turn").cast("long").alias("turn"),
        sanitise_text("role").alias("role"),
        sanitise_text("text").alias("text"),
    )
    oversized_keys, max_turns = materialize_and_aggregate(
        keyed_turns.groupBy("key").count().where(col("count") > part_size),
        F.max("count"),
    )
    parts = _group_as_single_parts(
        balanced_join(keyed_turns, oversized_keys, ["key"], "left_anti")
    )
    if max_turns:
        split_parts = _split_into_parts(
            balanced_join(keyed_turns, oversized_keys, ["key"], "left_semi"), part_size
        )
        max_parts = -(-max_turns // part_size)
        parts = parts.unionByName(
            _with_boundaries(split_parts, max_parts, costs, part_size)
        )
    return _repair_parts(parts, costs)


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return one ``(conv_id, part, place, role, text, edit, turn)`` row per repaired turn.

    ``part`` and ``place`` define the order. ``turn`` is the original number, or null if inserted.
    """
    exploded = repairs.select(
        "conv_id", "part", posexplode_outer("turns").alias("place", "one")
    )
    return exploded.where(col("place").isNotNull()).select(
        "conv_id", "part", "place", "one.*"
    )


def build_repair_report(
    repairs: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Report each conversation's ``REPAIR_METRICS``, full ``audit`` and ``repaired_sha256``.

    The digest covers the repaired turns as ``role:text`` lines. It must be computed sequentially,
    so the parts of a long conversation stream through one task. A ``conv_id`` in ``expected`` that
    has no turns is reported as an empty conversation.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    rendered = repairs.withColumn("text", array_join(lines, "\n")).drop("turns")
    digest = sha2("text", 256).alias("repaired_sha256")
    single_part = rendered.where(col("parts") == 1).select(
        "conv_id", *REPAIR_METRICS, "audit", digest
    )
    schema = single_part.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    sorted_parts = spread(
        rendered.where(col("parts") > 1), "conv_id"
    ).sortWithinPartitions("conv_id", "part")
    report = single_part.union(
        map_batches(
            sorted_parts,
            lambda batches: _aggregate_report_rows(batches, arrow_schema),
            schema,
        )
    )
    if expected is None:
        return report
    expected_ids = expected.select(col("conv_id").alias("expected")).distinct()
    defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (
        expected_ids.join(report, col("expected").eqNullSafe(col("conv_id")), "full")
        .withColumn("conv_id", coalesce("conv_id", "expected"))
        .drop("expected")
        .fillna(dict.fromkeys(REPAIR_METRICS, 0) | defaults)
    )


def _group_as_single_parts(turns: DataFrame) -> DataFrame:
    """Group each conversation's turns into a single part and flag their faults."""
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text")))

    def flag_faults(messages: Column) -> Column:
        return transform(
            "rows",
            lambda row, i: _with_fault(row, array_position(messages, messages[i]) <= i),
        )

    messages = transform("rows", lambda row: row.dropFields("turn"))
    return (
        spread(turns, "key")
        .groupBy("key")
        .agg(sorted_turns.alias("rows"))
        .select(
            "key",
            lit(0).cast("long").alias("part"),
            lit(1).cast("long").alias("parts"),
            let(messages, flag_faults).alias("rows"),
            lit(None).cast("struct<turn:long, role:string>").alias("previous"),
            lit(START).alias("entry"),
            lit(END).alias("goal"),
        )
    )


def _split_into_parts(turns: DataFrame, part_size: int) -> DataFrame:
    """Split into ``(key, part, parts, rows)``, distributing even tied or equal rows across tasks."""
    with_ids = turns.withColumn("place", monotonically_increasing_id())
    numbered = add_sequential_ids(with_ids, "number", with_ids.columns).withColumn(
        "said", text_digest(concat(sha2("role", 256), "text"))
    )
    first_seen = materialize(
        numbered.groupBy("key", "said").agg(F.min("number").alias("first_said"))
    )
    id_ranges = materialize(
        numbered.groupBy("key").agg(
            F.min("number").alias("first"), F.max("number").alias("last")
        )
    )

    def get_part_index(id_col: str) -> Column:
        return call_function("div", col(id_col) - col("first"), lit(part_size))

    row = _with_fault(struct("turn", "role", "text"), col("number") > col("first_said"))
    return materialize(
        balanced_join(
            balanced_join(numbered, id_ranges, ["key"]), first_seen, ["key", "said"]
        )
        .groupBy(
            "key",
            get_part_index("number").alias("part"),
            (get_part_index("last") + 1).alias("parts"),
        )
        .agg(
            sort_array(collect_list(struct_of(at=col("number"), row=row))).alias("rows")
        )
        .withColumn("rows", col("rows.row"))
    )


def _with_boundaries(
    parts: DataFrame, max_parts: int, costs: EditCosts, fan_in: int
) -> DataFrame:
    """Add each part's preceding turn and its required entry and goal states."""

    def solve_part(shape: str, is_last: bool) -> search.TransitionCosts:
        return search.compute_transition_costs(
            search.build_turn_stages(shape, is_last, costs)
        )

    is_last = (col("part") == col("parts") - 1).alias("last")
    shapes = spread(
        parts.select("key", "part", _encode_shape().alias("shape"), is_last),
        "key",
        "part",
    )
    part_costs = shapes.select(
        "key",
        "part",
        _apply_arrow_udf(solve_part, _TRANSITION_COSTS_TYPE, "shape", "last").alias(
            "run"
        ),
    )
    final_turn = element_at("rows", -1).dropFields("text", "fault")
    previous_turns = parts.select(
        "key", (col("part") + 1).alias("part"), final_turn.alias("previous")
    )
    states = _resolve_boundary_states(part_costs, max_parts, fan_in).join(
        previous_turns, ["key", "part"], "left"
    )
    return parts.join(materialize(states), ["key", "part"])


def _resolve_boundary_states(
    part_costs: DataFrame, max_parts: int, fan_in: int
) -> DataFrame:
    """Return ``(key, part, entry, goal)`` for up to ``max_parts`` solved parts per conversation.

    Parts are merged recursively in groups of ``fan_in`` until one remains. The root's states are
    known, and each group's states then determine those of its members.
    """
    if max_parts == 1:
        return part_costs.select(
            "key", "part", lit(START).alias("entry"), lit(END).alias("goal")
        )
    groups = materialize(
        part_costs.withColumn("group", call_function("div", col("part"), lit(fan_in)))
        .groupBy("key", "group")
        .agg(sort_array(collect_list(struct("part", "run"))).alias("members"))
        .select("key", col("group").alias("part"), col("members.run").alias("runs"))
    )
    merged_costs = _apply_arrow_udf(
        lambda runs: search.compute_transition_costs(search.build_run_stages(runs)),
        _TRANSITION_COSTS_TYPE,
        "runs",
    )
    group_states = _resolve_boundary_states(
        groups.select("key", "part", merged_costs.alias("run")),
        -(-max_parts // fan_in),
        fan_in,
    )
    member_states = _apply_arrow_udf(
        search.boundaries, "array<struct<entry:int, goal:int>>", "runs", "entry", "goal"
    )
    return (
        groups.join(group_states, ["key", "part"])
        .select("key", "part", posexplode(member_states).alias("member", "states"))
        .select("key", (col("part") * fan_in + col("member")).alias("part"), "states.*")
    )


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def sum_adjacent_pairs(metric: Callable[[Column, Column], Column]) -> Column:
        def evaluate_pair(row: Column, i: Column) -> Column:
            previous = get("rows", i - 1).dropFields("text", "fault")
            return metric(coalesce(previous, "previous"), row)

        return aggregate(transform("rows", evaluate_pair), lit(0).cast("long"), try_add)

    def count_missing_turns(previous: Column, row: Column) -> Column:
        is_increasing = row["turn"] > previous["turn"]
        return when(
            is_increasing, try_subtract(row["turn"] - 1, previous["turn"])
        ).otherwise(0)

    def flag_invalid_transition(previous: Column, row: Column) -> Column:
        initials = concat(_role_initial(previous), _role_initial(row))
        return (previous.isNotNull() & ~initials.isin(*VALID_ROLE_TRANSITIONS)).cast(
            "long"
        )

    def count_faults(fault: str) -> Column:
        return (
            size(F.filter("rows", lambda row: row["fault"] == fault))
            .cast("long")
            .alias(fault)
        )

    def apply_edit(step: Column) -> Column:
        original = get("rows", step["at"])
        role = coalesce(step["role"], original["role"])
        text = coalesce(original["text"], lit(""))
        return struct_of(role=role, text=text, edit=step["edit"], turn=original["turn"])

    # Spark cannot plan a Python UDF over nested lambdas. A generator keeps them out of its input.
    with_shape = parts.withColumn("shape", explode(array(_encode_shape())))
    solution = _apply_arrow_udf(
        lambda *args: _solve_shape(*args, costs),
        _SOLUTION_TYPE,
        "shape",
        "entry",
        "goal",
    )
    return with_shape.withColumn("best", solution).select(
        "key.conv_id",
        "part",
        "parts",
        sum_adjacent_pairs(count_missing_turns).alias("gaps"),
        *map(count_faults, FAULT_TYPES),
        sum_adjacent_pairs(flag_invalid_transition).alias("illegal"),
        "best.cost",
        "best.audit",
        transform("best.turns", apply_edit).alias("turns"),
    )


@lru_cache(maxsize=4096)
def _solve_shape(
    shape: str, entry: int, goal: int, costs: EditCosts
) -> tuple[int, str, list]:
    """Find a shape's minimum-cost repair. Cached because short conversations have few shapes."""
    cost, audit = search.find_min_cost_path(
        search.build_turn_stages(shape, goal == END, costs), entry, goal
    )
    return cost, audit, search.replay_audit(shape, entry, audit)


def _with_fault(row: Column, is_duplicate: Column) -> Column:
    def classify_fault(text: Column) -> Column:
        is_complete = greatest(*(text.endswith(mark) for mark in _SENTENCE_ENDS))
        conditions = [text == "", is_duplicate, ~is_complete]
        return coalesce(
            *(when(cond, name) for cond, name in zip(conditions, FAULT_TYPES))
        )

    return row.withField(
        "fault", let(rtrim(row["text"], lit(_WHITE_SPACE)), classify_fault)
    )


def _role_initial(row: Column) -> Column:
    initial = left(row["role"], lit(1))
    return when(initial.isin(*"sua"), initial).otherwise("?")


def _encode_shape() -> Column:
    def encode_turn(row: Column) -> Column:
        mark = when(row["fault"].isNull(), search.SOUND)
        mark = mark.when(row["fault"] == "truncated", search.TRUNCATED).otherwise(
            search.UNUSABLE
        )
        return concat(_role_initial(row), mark)

    return array_join(transform("rows", encode_turn), "")


def _apply_arrow_udf(
    function: Callable[..., Any], result_type: str, *columns: Column | str
) -> Column:
    """Apply ``function`` to each row's values, passing them to Python in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def map_rows(*batch: pa.Array) -> pa.Array:
        return pa.array(
            map(function, *(values.to_pylist() for values in batch)), arrow_type
        )

    return map_rows(*columns)


def _aggregate_report_rows(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield one report row per conversation from batches sorted by conversation and part."""
    rows = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        metrics = Counter()
        audits = []
        digest = hashlib.sha256()
        separator = ""
        for part in parts:
            metrics.update({name: part[name] for name in REPAIR_METRICS})
            audits.append(part["audit"])
            if part["text"]:
                digest.update((separator + part["text"]).encode())
                separator = "\n"
        row = {
            "conv_id": conv_id,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([{**metrics, **row}], schema)
