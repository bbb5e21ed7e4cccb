"""Format conversations as training windows with a token budget and a loss mask."""

import base64
import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import accumulate, batched, groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from gridshare.llm.batches import map_texts, split_text_batches
from gridshare.llm.chat_template import (
    BEGIN,
    SYSTEM_ROLE,
    TARGET_ROLE,
    format_turn,
    parse_turns,
    split_at_markers,
    unescape,
)
from gridshare.operators.groups import join_groups
from gridshare.operators.ordering import running_totals, sort_keys
from gridshare.sources.tables import materialize

# Pre-tokenization pattern applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer recurses on long runs of one character class, so chunk its input at token boundaries (before a space).
# Text with no such boundary for 20,000 characters is force-split, which may overcount by one token.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,20000}(?:\Z|(?<=\S)(?= \S))|.{20000}", re.DOTALL)

_TURN_ORDER = ("turn", "role", "xxhash64(text)")
_ROWS_PER_BATCH = 256
_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "n_repeated": pa.int32(),
        "n_tokens": pa.int64(),
        "over_budget": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)


class _Turn(NamedTuple):
    role: str
    marked: tuple[str, str, str]
    tokens: int


def build_training_windows(
    turns: DataFrame,
    ranks_path: str,
    max_tokens: int = 2048,
    history_turns: int = 2,
    segment_turns: int = 256,
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into training windows of whole turns.

    Each turn appears as a new turn in exactly one window. A window starts with repeated context: the conversation's
    opening system turn and as many of the previous ``history_turns`` as fit. Each output row has ``conv_id``,
    ``first_turn`` (the position of the first new turn), ``n_repeated``, ``n_tokens``, the formatted ``text`` and
    ``loss_spans``. The spans are code point ranges covering only new assistant text, so no turn contributes to the
    loss twice. Turns are never truncated: if the system turn plus one other turn exceeds ``max_tokens``, the window
    is flagged ``over_budget``.

    Tokens are counted with the tiktoken ranks at ``ranks_path``, and each marker counts as one token. Null texts and
    roles are treated as empty. Null turns sort last, with ties broken by role and text hash. Duplicate rows count as
    separate turns, and rows with a null id form one conversation. A new window starts at every multiple of
    ``segment_turns``, so long conversations can be processed in parallel. Texts may have any length, empty input
    returns no rows, and other columns are ignored.
    """
    ranks = Path(ranks_path).read_bytes()

    def format_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        count_tokens = _make_token_counter(ranks)
        for (conv_id, segment), group in groupby(
            _rows(batches), itemgetter("conv_id", "segment")
        ):
            rows = list(group)
            formatted = [format_turn(row["role"], row["text"]) for row in rows]
            messages = [
                _Turn(row["role"], parts, count_tokens("".join(parts)))
                for row, parts in zip(rows, formatted)
            ]
            n_carried = sum(row["carried"] for row in rows)
            has_system = rows[0]["position"] == 0 and rows[0]["role"] == SYSTEM_ROLE
            for context, start, end in _select_window_spans(
                messages, n_carried, has_system, max_tokens - 1, history_turns
            ):
                window_key = {
                    "conv_id": conv_id,
                    "first_turn": segment * segment_turns + start - n_carried,
                }
                yield window_key | _build_window(
                    context, messages[start:end], max_tokens
                )

    segments = _assign_segments(turns, history_turns, segment_turns).repartition(
        "conv_id", "segment"
    )
    sorted_segments = segments.sortWithinPartitions(
        *sort_keys(["conv_id", "segment", "position", *_TURN_ORDER])
    )
    return _map_rows(sorted_segments, format_segments, _WINDOW_SCHEMA)


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute checksums for each conversation to verify that no turn was dropped or included in the loss twice.

    ``windows`` is the output of ``build_training_windows``. ``turns_sha256`` hashes the role and text of all
    ``n_turns`` turns, each field followed by a newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped text in
    the loss spans. ``formatted_chars`` is the total length of all ``n_windows`` windows. Hashing is sequential, so a
    conversation's windows are streamed through a single task, which holds only a few in memory at a time.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, conv_windows in groupby(_rows(batches), itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            totals = dict.fromkeys(
                ("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0
            )
            for window in conv_windows:
                new_turns = list(parse_turns(window["text"]))[window["n_repeated"] :]
                loss_text = "".join(
                    unescape(window["text"][span["start"] : span["end"]])
                    for span in window["loss_spans"]
                )
                turns_hash.update(
                    "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
                )
                loss_hash.update(loss_text.encode())
                for name, amount in zip(
                    totals, (len(new_turns), len(loss_text), len(window["text"]), 1)
                ):
                    totals[name] += amount
            yield totals | {
                "conv_id": conv_id,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }

    return _map_rows(
        windows.repartition("conv_id").sortWithinPartitions("conv_id", "first_turn"),
        compute_digests,
        _DIGEST_SCHEMA,
    )


def _assign_segments(
    turns: DataFrame, history_turns: int, segment_turns: int
) -> DataFrame:
    """Assign each turn a ``segment``, and add a ``carried`` copy to each later segment that may need it as context.

    Only multi-segment conversations need their turns numbered. In all others, ``position`` is always zero.
    """
    normalized = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    long_conv_ids = materialize(
        normalized.groupBy("conv_id")
        .count()
        .where(f"count > {segment_turns}")
        .select("conv_id")
    )
    single_segment = join_groups(normalized, long_conv_ids, ["conv_id"], "left_anti")
    numbered = running_totals(
        join_groups(normalized, long_conv_ids, ["conv_id"], "left_semi"),
        ["conv_id"],
        _TURN_ORDER,
    )
    context_end = f"if(weight_before = 0 AND role = '{SYSTEM_ROLE}', weight_total, weight_before + {history_turns})"
    first_segment = f"weight_before div {segment_turns}"
    last_segment = f"least({context_end}, weight_total - 1) div {segment_turns}"
    exploded = numbered.selectExpr(
        "*", f"explode(sequence({first_segment}, {last_segment})) AS segment"
    )
    multi_segment = exploded.selectExpr(
        *normalized.columns,
        "weight_before AS position",
        "segment",
        f"segment > {first_segment} AS carried",
    )
    return multi_segment.union(single_segment.selectExpr("*", "0L", "0L", "false"))


def _select_window_spans(
    turns: Sequence[_Turn],
    start: int,
    has_system: bool,
    token_budget: int,
    history_turns: int,
) -> Iterator[tuple[list[_Turn], int, int]]:
    """Yield each window's context turns and range of new turns from ``start``, using prefix sums of token counts."""
    prefix_sums = list(accumulate((turn.tokens for turn in turns), initial=0))
    while start < len(turns):
        n_system = int(has_system and start > 0)
        available_tokens = token_budget - prefix_sums[n_system]
        earliest_start = bisect_left(
            prefix_sums, prefix_sums[start + 1] - available_tokens
        )
        history_start = min(max(earliest_start, start - history_turns, n_system), start)
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
            start + 1,
        )
        yield [*turns[:n_system], *turns[history_start:start]], start, end
        start = end


def _build_window(
    context_turns: Sequence[_Turn], new_turns: Sequence[_Turn], max_tokens: int
) -> dict:
    parts = [
        BEGIN,
        *(part for turn in (*context_turns, *new_turns) for part in turn.marked),
    ]
    end_offsets = list(accumulate(map(len, parts)))
    target_indices = (
        index
        for index, turn in enumerate(new_turns, len(context_turns))
        if turn.role == TARGET_ROLE
    )
    n_tokens = 1 + sum(turn.tokens for turn in (*context_turns, *new_turns))
    return {
        "n_repeated": len(context_turns),
        "n_tokens": n_tokens,
        "over_budget": n_tokens > max_tokens,
        "text": "".join(parts),
        "loss_spans": [
            {"start": end_offsets[3 * index + 1], "end": end_offsets[3 * index + 2]}
            for index in target_indices
        ],
    }


def _make_token_counter(ranks: bytes) -> Callable[[str], int]:
    @cache
    def get_encoding() -> tiktoken.Encoding:
        merges = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks.splitlines())
        }
        return tiktoken.Encoding(
            "chat", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
        )

    def count_tokens(formatted: str) -> int:
        parts = split_at_markers(formatted)
        chunks = (
            chunk for text in parts[::2] for chunk in _TEXT_CHUNK_PATTERN.findall(text)
        )
        return len(parts) // 2 + sum(
            len(get_encoding().encode_ordinary(chunk)) for chunk in chunks
        )

    return count_tokens


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in split_text_batches(batches):
        yield from batch.to_pylist()


def _map_rows(
    df: DataFrame,
    make_rows: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(make_rows(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return map_texts(df, map_batches, from_arrow_schema(schema))
