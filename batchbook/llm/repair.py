"""Detect defects in conversations and repair their role order with minimum-cost edits.

Spark detects the defects and applies the edits. The Python UDFs receive one character per row,
never the text, and return the shortest path from `edit_paths`. Long conversations are split into
parts whose paths are joined using fixed-size summaries, so no task ever holds an entire one.
"""

import math
from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    floor,
    get,
    greatest,
    lag,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    try_subtract,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from batchbook.llm.edit_paths import (
    CONVERSATION_END,
    DOOMED_ROW,
    EDGES_BY_ROW_KIND,
    START,
    collapse_steps,
    cheapest_repair,
    find_boundary_states,
)
from batchbook.llm.frames import empty_if_null
from batchbook.operators.joins import HotKeys, lookup
from batchbook.operators.sequences import compute_group_sizes, position, previous, scan
from batchbook.sources.scratch import materialize

ROW_SORT_COLUMNS = ("turn", "role", "text")
WHITESPACE = " \t\n\v\f\r"
SENTENCE_TERMINATORS = (".", "!", "?")

DEFECT_TYPES = ("blank", "duplicate", "truncated")
DEFECT_COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal")

# Each entry is the initial of the previous role followed by the initial of the next.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

STEP_TYPE = "array<struct<source int, target int, cost long, digits string>>"
BOUNDARY_STATES_TYPE = "array<struct<source int, target int>>"
REPAIR_TYPE = (
    "struct<cost long, audit string, turns array<struct<row int, role string>>>"
)


def repair_conversations(turns: DataFrame, rows_per_part: int = 256) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    A repaired conversation is either empty or an optional system turn followed by user/assistant
    pairs; roles are matched by their initial. Keeping a row costs 0, relabeling it with the
    expected role 2, deleting it 3 and inserting an empty turn 2. Blank and duplicate rows are
    always deleted, and retaining a truncated row costs 1 extra. Ties are broken by the smallest
    ``audit`` in ASCII order.

    Returns one row per ``part`` (zero-based) of a conversation's ``n_parts``, each covering at
    most ``rows_per_part`` input rows. Summing the metrics and concatenating the audits and turns
    gives the same result regardless of how the conversation is split:

    - ``gaps``: count of turn numbers missing between consecutive rows
    - ``blank``, ``duplicate``, ``truncated``: counts of rows that contain only whitespace, repeat
      an earlier role and text, or lack a sentence terminator; only a row's first defect counts
    - ``illegal``: count of invalid role transitions between adjacent rows
    - ``cost``, ``audit``: the total edit cost, and the initials of the edits in order
    - ``turns``: the repaired ``role`` and ``text``, with the original ``turn``

    Rows are ordered by turn, nulls first, then by role and text, so a repeated row is a duplicate.
    Null roles and texts are treated as empty, and texts are never truncated. Rows with a null
    ``conv_id`` form one conversation. Empty input produces no rows.
    """
    if rows_per_part < 2:
        raise ValueError("a part needs at least two rows")
    turns = turns.select(
        "conv_id",
        "turn",
        *[empty_if_null(name).alias(name) for name in ROW_SORT_COLUMNS[1:]],
    )
    long_sizes = materialize(
        compute_group_sizes(turns, ["conv_id"]).where(col("n_rows") > rows_per_part)
    )
    if long_sizes.isEmpty():
        return _repair_parts(_group_short_conversations(turns))

    hot_keys = HotKeys(turns, ["conv_id"], ROW_SORT_COLUMNS)
    short_conv_turns = lookup(
        turns, long_sizes, ["conv_id"], "left_anti", match_nulls=True, hot=hot_keys
    )
    long_conv_turns = lookup(
        turns, long_sizes, ["conv_id"], "inner", match_nulls=True, hot=hot_keys
    )
    return _repair_parts(
        _group_short_conversations(short_conv_turns).unionByName(
            _split_long_conversations(long_conv_turns, long_sizes, rows_per_part)
        )
    )


def _group_short_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate each short conversation into one part, using a single shuffle."""
    turn_window = Window.partitionBy("conv_id").orderBy(*ROW_SORT_COLUMNS)
    rows = turns.withColumns(
        {
            "place": row_number().over(turn_window),
            "before": lag(_row_summary()).over(turn_window),
        }
    )
    first_occurrence = F.min("place").over(
        Window.partitionBy("conv_id", "role", "text")
    )
    rows = rows.withColumn("first_said", first_occurrence).selectExpr(
        "*", "0L AS part", "1L AS n_parts"
    )
    return _aggregate_parts(rows).withColumns(
        {"source": lit(START), "target": lit(START)}
    )


def _split_long_conversations(
    turns: DataFrame, sizes: DataFrame, rows_per_part: int
) -> DataFrame:
    """Split long conversations into parts, each with the entry and exit states of its path."""
    # A unique row id lets even identical rows be distributed across tasks.
    turns = materialize(turns.withColumn("serial", monotonically_increasing_id()))
    scan_columns = {"place": position(), "before": previous(_row_summary())}
    dedup_key = concat(length("role"), lit(":"), "role", "text")
    rows = scan(turns, ["conv_id"], [*ROW_SORT_COLUMNS, "serial"], scan_columns, sizes)
    rows = materialize(rows.withColumn("said", sha2(dedup_key, 256)))

    join_keys = ["conv_id", "said"]
    first_occurrences = rows.groupBy(*join_keys).agg(F.min("place").alias("first_said"))
    rows = lookup(
        rows,
        first_occurrences,
        join_keys,
        match_nulls=True,
        hot=HotKeys(rows, join_keys, ["place"]),
    )
    part_columns = {
        "part": floor((col("place") - 1) / rows_per_part),
        "n_parts": ceil(col("n_rows") / rows_per_part),
    }
    parts = materialize(_aggregate_parts(rows.withColumns(part_columns)))

    summarize_udf = _make_arrow_udf(
        lambda kinds: collapse_steps([EDGES_BY_ROW_KIND[kind] for kind in kinds]),
        STEP_TYPE,
    )
    (max_parts,) = parts.agg(F.max("n_parts")).first()
    boundary_states = _resolve_boundary_states(
        parts.withColumn("step", summarize_udf("kinds")), max_parts, rows_per_part
    )
    return lookup(parts, boundary_states, ["conv_id", "part"], match_nulls=True)


def _resolve_boundary_states(
    parts: DataFrame, max_parts: int, parts_per_group: int
) -> DataFrame:
    """Compute each part's ``source`` and ``target`` state by recursively grouping the parts."""
    if max_parts == 1:
        return parts.selectExpr(
            "conv_id", "part", f"{START} AS source", f"{START} AS target"
        )

    def to_edge_tuples(steps: list[list[dict]]) -> list[list[tuple]]:
        return [[tuple(edge.values()) for edge in step] for step in steps]

    sorted_steps = sort_array(collect_list(struct("part", "step")))["step"].alias(
        "steps"
    )
    groups = parts.groupBy(
        "conv_id", floor(col("part") / parts_per_group).alias("group")
    )
    groups = materialize(groups.agg(sorted_steps).withColumnRenamed("group", "part"))
    summarize_udf = _make_arrow_udf(
        lambda steps: collapse_steps(to_edge_tuples(steps)), STEP_TYPE
    )
    max_groups = math.ceil(max_parts / parts_per_group)
    group_states = _resolve_boundary_states(
        groups.withColumn("step", summarize_udf("steps")), max_groups, parts_per_group
    )

    boundary_states_udf = _make_arrow_udf(
        lambda steps, *states: find_boundary_states(to_edge_tuples(steps), *states),
        BOUNDARY_STATES_TYPE,
    )
    return (
        lookup(groups, group_states, ["conv_id", "part"], match_nulls=True)
        .select(
            "conv_id",
            "part",
            posexplode(boundary_states_udf("steps", "source", "target")),
        )
        .select(
            "conv_id",
            (col("part") * parts_per_group + col("pos")).alias("part"),
            "col.*",
        )
    )


def _row_summary() -> Column:
    """Return a struct of the turn number and role initial, for comparison with the next row."""
    return struct("turn", left("role", lit(1)).alias("initial"))


def _aggregate_parts(rows: DataFrame) -> DataFrame:
    """Aggregate each part's `DEFECT_COUNT_COLUMNS`, sorted ``rows`` and `edit_paths` ``kinds``."""
    last_character = right(rtrim("text", lit(WHITESPACE)), lit(1))
    rows = rows.withColumns(
        {"ending": last_character, "initial": _row_summary()["initial"]}
    )
    rows = rows.withColumn(
        "fault",
        when(col("ending") == "", "blank")
        .when(col("place") > col("first_said"), "duplicate")
        .when(~col("ending").isin(*SENTENCE_TERMINATORS), "truncated"),
    )
    defect, initial = col("fault"), col("initial")
    normalized_initial = when(initial.isin("s", "u", "a"), initial).otherwise("x")
    kind = (
        when(defect.isNull(), normalized_initial)
        .when(defect == "truncated", upper(normalized_initial))
        .otherwise(DOOMED_ROW)
    )
    n_skipped = greatest(try_subtract("turn", "before.turn") - 1, lit(0))
    row = struct("place", kind.alias("kind"), *ROW_SORT_COLUMNS)
    parts = rows.groupBy("conv_id", "part", "n_parts").agg(
        F.sum(n_skipped).alias("gaps"),
        *[count_if(defect == name).alias(name) for name in DEFECT_TYPES],
        count_if(
            ~concat("before.initial", initial).isin(*VALID_ROLE_TRANSITIONS)
        ).alias("illegal"),
        sort_array(collect_list(row)).alias("rows"),
    )
    end_marker = when(col("part") == col("n_parts") - 1, CONVERSATION_END)
    return parts.withColumn("kinds", concat_ws("", "rows.kind", end_marker))


def _repair_parts(parts: DataFrame) -> DataFrame:
    def build_repaired_turn(turn: Column) -> Column:
        row = get("rows", turn["row"])
        role = coalesce(turn["role"], row["role"]).alias("role")
        return struct(
            role, empty_if_null(row["text"]).alias("text"), row["turn"].alias("turn")
        )

    repair_udf = _make_arrow_udf(cheapest_repair, REPAIR_TYPE, remember=True)
    return parts.withColumn("repair", repair_udf("kinds", "source", "target")).select(
        "conv_id",
        "part",
        "n_parts",
        *DEFECT_COUNT_COLUMNS,
        "repair.cost",
        "repair.audit",
        transform("repair.turns", build_repaired_turn).alias("turns"),
    )


def _make_arrow_udf(
    func: Callable, result_ddl: str, remember: bool = False
) -> Callable[..., Column]:
    """Wrap a row-wise function in an Arrow UDF; ``remember`` memoizes results within each batch."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def apply(*columns: pa.Array) -> pa.Array:
        results = map(
            cache(func) if remember else func, *[c.to_pylist() for c in columns]
        )
        return pa.array(list(results), arrow_type)

    return apply
