"""Minimum-cost structural repair of chat transcripts, with an audit of the faults found.

The input has one row per turn: ``conv_id``, an integer ``turn``, ``role`` and ``text``. A row's fault is the first that
applies: blank (whitespace only), duplicate (same role and text as an earlier row) or truncated (does not end in
``.``, ``!`` or ``?``). Blank and duplicate rows are always deleted; see ``turn_taking`` for the other rules.

Tasks process blocks of consecutive rows. Most conversations fit in one block and need a single shuffle. Longer ones are
numbered with running sums and their blocks are repaired in parallel, with the same result as a single-block repair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    isnotnull,
    isnull,
    left,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from duecast.functions.expressions import integer_divide
from duecast.llm.lightest_paths import (
    TRANSITIONS_TYPE,
    collapse_steps,
    resolve_path_states,
)
from duecast.llm.tables import attach, apply_row_udf, stored
from duecast.llm.turn_taking import (
    BLANK,
    CLOSED,
    DELETE,
    DUPLICATE,
    EDITS_TYPE,
    FAULTS,
    OPENING,
    TRUNCATED,
    EditCosts,
    TurnOrderAligner,
)
from duecast.operators.frames import union_by_name
from duecast.operators.running import with_running_sums
from duecast.operators.tasks import arrow_type

BLOCK_ROWS = 512

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_REPORT_BATCH_SIZE = 4096


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return one row per edit: ``conv_id``, ``step``, ``edit``, ``cost``, ``fault``, ``turn``, ``role`` and ``text``.

    ``edit`` is K(eep), R(erole), D(elete) or I(nsert). The non-D rows, ordered by ``step``, form the repaired
    conversation and carry the new roles. Inserted rows have a null ``turn`` and empty text. Ties in cost are broken by
    the lexicographic order of the edit codes. ``block_rows`` does not affect the edits.

    Null text counts as blank, a null role matches none of the three valid roles, and null turns sort first. Rows with
    the same turn are ordered by role, text prefix and text hash, so duplicate rows are adjacent. Rows with a null
    ``conv_id`` form one conversation. Texts are never truncated, empty input returns no rows, and other columns are
    ignored.
    """
    blocks = union_by_name(_build_edited_blocks(turns_df, costs, block_rows))
    edits_df = blocks.select(
        "conv_id", "number", posexplode("edits").alias("at", "made")
    )
    # There are at most two insertions per row, plus two at the end.
    step = col("number") * (3 * block_rows + 2) + col("at")
    return edits_df.select("conv_id", step.alias("step"), "made.*")


def get_repaired_turns(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Apply ``repair_conversations`` and return the four input columns, with turns renumbered from 0.

    Edge cases are handled as in that function. A conversation whose rows are all deleted is dropped.
    """
    edits_df = repair_conversations(turns_df, costs, block_rows)
    retained_df = stored(
        edits_df.where(col("edit") != DELETE).select("conv_id", "step", "role", "text")
    )
    numbered_df = with_running_sums(
        retained_df, ["conv_id"], ["step"], {"position": lit(1)}
    )
    return numbered_df.select(
        "conv_id", (col("position") - 1).alias("turn"), "role", "text"
    )


def audit_conversations(
    turns_df: DataFrame,
    expected_df: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per conversation summarising the faults and edits from ``repair_conversations``.

    ``gaps`` counts the missing turn numbers between the minimum and maximum, capped at the largest bigint. ``blank``,
    ``duplicate`` and ``truncated`` count faulty rows, and ``illegal`` counts invalid role transitions. ``cost`` is the
    total edit cost, ``audit`` the concatenated edit codes, and ``repaired_sha256`` a digest of the repaired
    ``role:text`` lines. The digest is computed block by block, so only ``audit`` grows with conversation length.

    If ``expected_df`` is given, return one row per ``conv_id`` in it instead, with an empty report for ids with no turns.
    """
    short_df, *long_dfs = map(
        _summarize_blocks, _build_edited_blocks(turns_df, costs, block_rows)
    )
    sorted_df = union_by_name(
        [
            short_df,
            *(
                df.repartition("conv_id").sortWithinPartitions("conv_id", "number")
                for df in long_dfs
            ),
        ]
    )
    count_fields = ", ".join(f"{name}: bigint" for name in _COUNT_COLUMNS)
    id_type = short_df.schema["conv_id"].dataType.simpleString()
    schema = f"struct<conv_id: {id_type}, {count_fields}, audit: string, repaired_sha256: string>"
    arrow_schema = pa.schema(arrow_type(schema))
    reports_df = sorted_df.mapInArrow(
        lambda batches: _iter_report_batches(batches, arrow_schema), schema
    )
    if expected_df is None:
        return reports_df
    return attach(
        expected_df.select("conv_id").distinct(), reports_df, ["conv_id"]
    ).fillna(_report([]))


def _build_edited_blocks(
    turns_df: DataFrame, costs: EditCosts, block_rows: int
) -> list[DataFrame]:
    """Return blocks with ``rows`` and ``edits``: one DataFrame for single-block conversations, one for any longer ones."""
    if block_rows < 2:
        raise ValueError("A block must have room for two rows")
    aligner = TurnOrderAligner(costs)
    text = coalesce("text", lit(""))
    rows_df = turns_df.select(
        "conv_id", col("turn").cast("long").alias("turn"), "role", text.alias("text")
    )
    long_convs_df = stored(
        rows_df.groupBy("conv_id")
        .agg(count("*").alias("n_rows"))
        .where(col("n_rows") > block_rows)
    )
    n_long, max_rows = long_convs_df.agg(count("*"), F.max("n_rows")).first()
    if not n_long:
        return [_with_edits(_build_single_blocks(rows_df), aligner)]
    rows_df = attach(rows_df, long_convs_df, ["conv_id"], n_long)
    split_blocks_df = _split_long_conversations(
        rows_df.where(isnotnull("n_rows")), max_rows, aligner, block_rows
    )
    return [
        _with_edits(blocks, aligner)
        for blocks in (
            _build_single_blocks(rows_df.where(isnull("n_rows"))),
            split_blocks_df,
        )
    ]


def _build_single_blocks(rows_df: DataFrame) -> DataFrame:
    numbered_df = rows_df.withColumn(
        "position",
        row_number().over(Window.partitionBy("conv_id").orderBy(*_turn_sort_keys())),
    )
    first_position = F.min("position").over(
        Window.partitionBy("conv_id", "role", "text")
    )
    blocks = (
        numbered_df.withColumn("first", first_position)
        .groupBy("conv_id")
        .agg(_collect_sorted_turns())
    )
    return blocks.withColumns(
        {"number": lit(0).cast("long"), "start": lit(OPENING), "end": lit(CLOSED)}
    )


def _split_long_conversations(
    rows_df: DataFrame, max_rows: int, aligner: TurnOrderAligner, block_rows: int
) -> DataFrame:
    # The row number only prevents skew, by spreading identical rows across the partitions of the running sum.
    rows_df = stored(
        rows_df.withColumns(
            {"digest": sha2("text", 256), "row_no": monotonically_increasing_id()}
        )
    )
    numbered_df = stored(
        with_running_sums(
            rows_df, ["conv_id"], [*_turn_sort_keys(), "row_no"], {"position": lit(1)}
        )
    )
    dedup_keys = ["conv_id", "role", "digest"]
    numbered_df = attach(
        numbered_df,
        numbered_df.groupBy(*dedup_keys).agg(F.min("position").alias("first")),
        dedup_keys,
    )
    is_last = bool_or(col("position") == col("n_rows")).alias("is_last")
    block_number = integer_divide(col("position") - 1, block_rows).alias("number")
    blocks = stored(
        numbered_df.groupBy("conv_id", block_number).agg(
            _collect_sorted_turns(), is_last
        )
    )

    input_cols = "rows.initial", "rows.fault", "is_last"
    transitions = apply_row_udf(
        lambda *block: collapse_steps(aligner.steps(*block)),
        TRANSITIONS_TYPE,
        *input_cols,
    )
    steps_df = blocks.select(
        col("conv_id").alias("chain"), "number", transitions.alias("moves")
    )
    states_df = resolve_path_states(
        steps_df, -(-max_rows // block_rows), (OPENING, CLOSED), block_rows
    )
    return attach(blocks, states_df, {"chain": col("conv_id"), "number": col("number")})


def _turn_sort_keys() -> list[Column | str]:
    """Return the sort keys for turns. Text only breaks ties, using a prefix and a hash to bound the key size."""
    return ["turn", "role", left("text", lit(64)), xxhash64("text")]


def _collect_sorted_turns() -> Column:
    """Collect a block's rows in order with their faults. A row is a duplicate if its ``position`` exceeds ``first``."""
    trimmed = rtrim("text", lit(_WHITE_SPACE))
    fault = (
        when(trimmed == "", BLANK)
        .when(col("position") > col("first"), DUPLICATE)
        .when(
            ~(trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")),
            TRUNCATED,
        )
    )
    role_initial = left(make_valid_utf8(coalesce("role", lit(""))), lit(1))
    position = col("position").cast("long").alias("position")
    row = struct(
        position,
        "turn",
        "role",
        "text",
        role_initial.alias("initial"),
        fault.alias("fault"),
    )
    return sort_array(collect_list(row)).alias("rows")


def _with_edits(blocks: DataFrame, aligner: TurnOrderAligner) -> DataFrame:
    def apply_edit(edit: Column) -> Column:
        row = get("rows", edit["at"])
        return struct(
            edit["edit"].alias("edit"),
            edit["cost"].alias("cost"),
            row["fault"].alias("fault"),
            row["turn"].alias("turn"),
            coalesce(edit["new_role"], row["role"]).alias("role"),
            coalesce(row["text"], lit("")).alias("text"),
        )

    planned_df = blocks.withColumn(
        "plan",
        apply_row_udf(
            aligner.edits, EDITS_TYPE, "rows.initial", "rows.fault", "start", "end"
        ),
    )
    return planned_df.select(
        "conv_id", "number", "rows", transform("plan", apply_edit).alias("edits")
    )


def _summarize_blocks(blocks: DataFrame) -> DataFrame:
    retained_edits = F.filter("edits", lambda edit: edit["edit"] != DELETE)
    lines = transform(
        retained_edits, lambda edit: concat(edit["role"], lit(":"), edit["text"])
    )
    return blocks.select(
        "conv_id",
        "number",
        "rows.turn",
        "rows.initial",
        "rows.fault",
        "edits.cost",
        array_join("edits.edit", "").alias("audit"),
        array_join(lines, "\n").cast("binary").alias("lines"),
    )


def _iter_report_batches(
    batches: Iterator[pa.RecordBatch], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    by_conversation = groupby(
        (block for batch in batches for block in batch.to_pylist()),
        lambda b: b["conv_id"],
    )
    reports = (
        {"conv_id": conv_id, **_report(blocks)} for conv_id, blocks in by_conversation
    )
    while chunk := list(islice(reports, _REPORT_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(chunk, arrow_schema)


def _report(blocks: Iterable[dict]) -> dict[str, int | str]:
    """Merge one conversation's block summaries into a report. The blocks must be in order."""
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    audit_parts = []
    digest = sha256()
    turns, role_initials, separator = [], [], b""
    for block in blocks:
        turns = turns[-1:] + [turn for turn in block["turn"] if turn is not None]
        role_initials = role_initials[-1:] + block["initial"]
        counts["gaps"] += sum(
            next_turn - turn - 1
            for turn, next_turn in zip(turns, turns[1:])
            if next_turn > turn
        )
        counts["illegal"] += sum(
            pair not in _VALID_ROLE_TRANSITIONS
            for pair in zip(role_initials, role_initials[1:])
        )
        counts["cost"] += sum(block["cost"])
        for fault in filter(None, block["fault"]):
            counts[fault] += 1
        audit_parts.append(block["audit"])
        if block["lines"]:
            digest.update(separator + block["lines"])
            separator = b"\n"
    counts["gaps"] = min(counts["gaps"], 2**63 - 1)
    return counts | {
        "audit": "".join(audit_parts),
        "repaired_sha256": digest.hexdigest(),
    }
