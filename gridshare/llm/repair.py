"""Detect faults in conversations and apply the minimum-cost edits that make their roles alternate.

Each row is encoded as one symbol, so repairs are planned without the text. A conversation's symbols are split into
segments that tasks solve independently (see ``repair_plans``). Only the small per-segment transfer matrices are
combined to choose the edits, and the text is shuffled once, to join it to the retained rows.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from gridshare.llm.batches import map_texts
from gridshare.llm.repair_plans import (
    FAULTS,
    ROLES,
    SYMBOLS,
    EditCosts,
    TransferEntry,
    find_min_cost_audits,
    flatten,
    compute_transfer_matrices,
)
from gridshare.operators.groups import join_groups, with_group_aggregates, summarize
from gridshare.operators.ordering import first_per_group, running_totals
from gridshare.sources.tables import Scratch, materialize

SEGMENT_ROWS = 4096
DEFAULT_COSTS = EditCosts()

_WHITESPACE_SQL = r"' \t\n\u000B\u000C\r'"
_ROW_KEY_COLUMNS = ["conv_id", "turn", "content"]
_ROW_KEY = "cast(struct(conv_id, turn, content) AS struct<conv_id: bigint, turn: bigint, content: binary>) AS row_key"
_TRANSFER_ENTRY_TYPE = pa.struct(
    {"after": pa.int8(), "cost": pa.int64(), "audit": pa.string()}
)
_SEGMENT_FIELDS = {
    "conv_id": pa.int64(),
    "first_place": pa.int64(),
    "symbols": pa.string(),
}
_SOLVED_SEGMENT_SCHEMA = pa.schema(
    _SEGMENT_FIELDS | {"transfer": pa.list_(pa.list_(_TRANSFER_ENTRY_TYPE))}
)
_PLAN_SCHEMA = pa.schema(
    _SEGMENT_FIELDS
    | {
        "audit": pa.string(),
        "first_position": pa.int64(),
        "system_rows": pa.int64(),
        "cost": pa.int64(),
    }
)
_EDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "place": pa.int64(),
        "position": pa.int64(),
        "edit": pa.string(),
        "due_role": pa.string(),
    }
)
_DIGEST_SCHEMA = pa.schema({"conv_id": pa.int64(), "sha256": pa.string()})


class RepairResult(NamedTuple):
    """Result of ``repair_conversations``: a ``report`` with one row per conversation, and the repaired ``turns``."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, costs: EditCosts = DEFAULT_COSTS, segment_rows: int = SEGMENT_ROWS
) -> RepairResult:
    """Edit rows (``conv_id``, ``turn``, ``role``, ``text``) so that their role initials match ``(s?(ua)+)?``.

    A row's fault is the first that applies: ``blank`` (only whitespace), ``duplicate`` (same role and text as an
    earlier row) or ``truncated`` (doesn't end in one of ``.!?``). Blank and duplicate rows are always deleted. The
    report counts these faults, ``gaps`` in the turn numbers and ``illegal`` role transitions. It also gives the
    minimum ``cost`` and its ``audit``, an edit script of D (delete), I (insert), K (keep) and R (rerole). Ties go to
    the lexicographically smallest audit. Repaired turns are numbered from 0 and record their ``edit``. Inserted turns
    have empty text, and a conversation may have all of its rows deleted.

    Null roles and texts are treated as empty, null turns sort first, and rows with a null ``conv_id`` form one
    conversation. Rows with the same turn number are ordered by role, text prefix and hash, so a repeated row counts
    as a duplicate. Texts and conversations may have any length, and ``segment_rows`` never affects results. Empty
    input returns no rows. Other columns are ignored, regardless of their names.
    """
    if min(costs) < 0 or not costs.insert:
        raise ValueError("No cost may be negative, and inserting must cost something")
    rows = turns.selectExpr(
        "bigint(conv_id)",
        "bigint(turn)",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    ).selectExpr("*", "unhex(md5(concat(length(role), ':', role, text))) AS content")
    deduplicated = _deduplicate_turns(rows)
    plans = materialize(
        _plan_repairs(_build_segments(deduplicated, segment_rows), costs)
    )
    return RepairResult(
        _build_report(deduplicated, plans), _apply_repairs(rows, deduplicated, plans)
    )


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of the ``role:text`` lines of each ``conv_id``.

    The hash can't be computed in parallel, so each conversation's rows are streamed through it in order.
    """

    def hash_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            digest = hashlib.sha256()
            for index, (_, _, line) in enumerate(rows):
                digest.update(b"\n" + line if index else line)
            yield conv_id, digest.hexdigest()

    lines = turns.selectExpr("conv_id", "turn", "binary(concat(role, ':', text))")
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return map_texts(
        ordered,
        lambda batches: _to_record_batches(hash_conversations(batches), _DIGEST_SCHEMA),
        from_arrow_schema(_DIGEST_SCHEMA),
    )


def _deduplicate_turns(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its ``copies``, role ``initial``, and its first copy's ``place`` and ``fault``."""
    last_char = f"right(trim(TRAILING {_WHITESPACE_SQL} FROM text), 1)"
    fault = f"CASE WHEN {last_char} = '' THEN 'blank' WHEN {last_char} IN ('.', '!', '?') THEN 'sound' ELSE 'truncated' END"
    keys = [*_ROW_KEY_COLUMNS, "role", "left(text, 16) AS opening", f"{fault} AS fault"]
    with Scratch() as scratch:
        distinct = scratch.store(summarize(rows, keys, {"copies": "count(*)"}))
        first_turn_aggs = {
            "first_turn": "min(turn)",
            "has_unnumbered": "bool_or(turn IS NULL)",
        }
        with_first_turn = scratch.store(
            with_group_aggregates(distinct, ["conv_id", "content"], first_turn_aggs)
        )
        order = ["turn IS NOT NULL", "turn", "role", "opening", "content"]
        is_first = "turn <=> if(has_unnumbered, NULL, first_turn)"
        deduplicated = running_totals(
            with_first_turn, ["conv_id"], order, "copies"
        ).selectExpr(
            *_ROW_KEY_COLUMNS,
            "copies",
            "weight_before AS place",
            "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o') AS initial",
            f"if(fault = 'blank' OR {is_first}, fault, 'duplicate') AS fault",
        )
        return materialize(deduplicated)


def _build_segments(deduplicated: DataFrame, segment_rows: int) -> DataFrame:
    def build_symbol_sql(fault: str) -> str:
        index = f"{len(ROLES)} * (array_position(array{FAULTS}, {fault}) - 1) + instr('{ROLES}', initial)"
        return f"substring('{SYMBOLS}', int({index}), 1)"

    duplicate_symbol = build_symbol_sql("if(fault = 'blank', fault, 'duplicate')")
    runs = deduplicated.selectExpr(
        "conv_id",
        "place",
        f"{build_symbol_sql('fault')} || repeat({duplicate_symbol}, int(copies - 1)) AS run",
    )
    symbols_sql = "array_join(sort_array(collect_list(struct(place, run))).run, '')"
    keys = ["conv_id", f"place div {segment_rows}"]
    return summarize(
        runs, keys, {"first_place": "min(place)", "symbols": symbols_sql}
    ).select(*_SEGMENT_FIELDS)


def _plan_repairs(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each segment's ``audit`` and repaired ``first_position``, with its conversation's cost and system rows."""

    def add_transfer_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch["symbols"].dictionary_encode()
            matrices = [
                [
                    [
                        (end_state, cost, flatten(audit))
                        for end_state, cost, audit in row
                    ]
                    for row in matrix
                ]
                for matrix in compute_transfer_matrices(
                    encoded.dictionary.to_pylist(), costs
                )
            ]
            yield batch.append_column(
                "transfer",
                pa.array(matrices, _SOLVED_SEGMENT_SCHEMA.types[-1]).take(
                    encoded.indices
                ),
            )

    def select_min_cost_plans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            _, places, symbols, matrices = zip(*rows)
            transfers = (
                [[TransferEntry(**entry) for entry in row] for row in matrix]
                for matrix in matrices
            )
            cost, audits = find_min_cost_audits(transfers, costs)
            sizes = [len(audit) - audit.count("D") for audit in audits]
            position, system_rows = 0, sum(sizes) % 2
            for place, segment_symbols, audit, size in zip(
                places, symbols, audits, sizes
            ):
                yield conv_id, place, segment_symbols, audit, position, system_rows, cost
                position += size

    solved = map_texts(
        segments, add_transfer_matrices, from_arrow_schema(_SOLVED_SEGMENT_SCHEMA)
    )
    ordered = solved.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_place"
    )
    return map_texts(
        ordered,
        lambda batches: _to_record_batches(
            select_min_cost_plans(batches), _PLAN_SCHEMA
        ),
        from_arrow_schema(_PLAN_SCHEMA),
    )


def _build_report(deduplicated: DataFrame, plans: DataFrame) -> DataFrame:
    fault_counts = {
        "gaps": "coalesce(max(turn) - min(turn) + 1 - count(DISTINCT turn), 0)",
        "blank": "sum(if(fault = 'blank', copies, 0))",
        "duplicate": "sum(CASE fault WHEN 'blank' THEN 0 WHEN 'duplicate' THEN copies ELSE copies - 1 END)",
        "truncated": "count_if(fault = 'truncated')",
    }
    parts = "sort_array(collect_list(struct(first_place, symbols, audit)))"
    initials = f"translate(array_join(parts.symbols, ''), '{SYMBOLS}', '{ROLES * len(FAULTS)}')"
    plan_summaries = summarize(
        plans, ["conv_id"], {"cost": "max(cost)", "parts": parts}
    ).selectExpr(
        "conv_id",
        f"bigint(regexp_count({initials}, '(?!su|ua|au).(?=.)')) AS illegal",
        "cost",
        "array_join(parts.audit, '') AS audit",
    )
    return join_groups(
        summarize(deduplicated, ["conv_id"], fault_counts), plan_summaries, ["conv_id"]
    )


def _apply_repairs(
    rows: DataFrame, deduplicated: DataFrame, plans: DataFrame
) -> DataFrame:
    def explode_audits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, place, _, audit, position, system_rows, _ in _rows(batches):
            for edit in audit:
                if edit != "D":
                    yield conv_id, place, position, edit, (
                        "assistant" if (position - system_rows) % 2 else "user"
                    )
                position = position + (edit != "D")
                place = place + (edit != "I")

    repartitioned = plans.repartition("conv_id", "first_place")
    edits = materialize(
        repartitioned.mapInArrow(
            lambda batches: _to_record_batches(explode_audits(batches), _EDIT_SCHEMA),
            from_arrow_schema(_EDIT_SCHEMA),
        )
    )
    row_edits = join_groups(
        edits.where("edit != 'I'"), deduplicated, ["conv_id", "place"]
    )
    texts = first_per_group(
        rows.selectExpr(_ROW_KEY, "role", "text"), ["row_key"], ["row_key"]
    )
    retained_turns = texts.join(
        row_edits.selectExpr(_ROW_KEY, "position", "edit", "due_role"), "row_key"
    ).selectExpr(
        "row_key.conv_id",
        "position AS turn",
        "if(edit = 'K', role, due_role) AS role",
        "text",
        "edit",
    )
    return retained_turns.union(
        edits.where("edit = 'I'").selectExpr(
            "conv_id", "position", "due_role", "''", "edit"
        )
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, SEGMENT_ROWS):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema)
