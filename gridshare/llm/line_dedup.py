"""Removes exact and near-duplicate lines across a corpus, keeping the first occurrence in each duplicate group.

Each distinct normalised line gets a SimHash, and a self-join on pigeonhole blocks groups candidate duplicates into
*neighbourhoods* (see ``line_hashes``). Text is fetched and shuffled only for lines in a neighbourhood, where candidate
pairs that are not yet connected are verified by edit distance. Neither step emits more rows than it has input lines,
regardless of how many variants a line or template has. Documents are joined to the line positions to retain, so
additional copies of a line are never stored.
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshare.functions.arrays import expand
from gridshare.llm.batches import (
    SLICE_BYTES,
    to_utf8_bytes,
    map_texts,
    split_text_batches,
)
from gridshare.llm.corpus import select_keyed_texts, wrap_distinct_docs
from gridshare.llm.edit_distance import EditSimilarityMatcher
from gridshare.llm.hash_filter import hash_filter
from gridshare.llm.line_hashes import (
    FINGERPRINT_BITS,
    MAX_DISTANCE,
    to_uint64_words,
    build_similarity_forest,
    hamming_distances,
    compute_line_fingerprints,
)
from gridshare.llm.linking import SpanningForest, assign_tiles
from gridshare.operators.graph import find_connected_components, with_component
from gridshare.operators.groups import with_group_aggregates, summarize
from gridshare.operators.ordering import first_per_group
from gridshare.session import freeing_shuffles, get_parallelism
from gridshare.sources.tables import Scratch, materialize

# Approximate limits on the number of fingerprints and texts, respectively, that a task compares at a time.
TILE_ROWS = 250_000
TILE_LINES = 20_000

_LINE_LOCATION = "struct(doc_id, text_hash, position)"
_SEPARATOR_BYTES = (string.punctuation + "\t\v\f\r").encode()
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATOR_BYTES, b" " * len(_SEPARATOR_BYTES))
_WORD_CHAR_PATTERN = (
    "[^ " + "".join(rf"\x{byte:02x}" for byte in _SEPARATOR_BYTES) + "]"
)


def drop_duplicate_lines(
    docs: DataFrame,
    min_similarity: float = 0.8,
    exact: bool = False,
    tile_rows: int = TILE_ROWS,
    tile_lines: int = TILE_LINES,
) -> DataFrame:
    """Deduplicate lines and return ``doc_id``, the cleaned ``text``, the original ``n_lines`` and ``n_removed``.

    Text is split on line feeds. For comparison, lines are lowercased and runs of ASCII punctuation and whitespace are
    collapsed to one space. Two lines match if their fingerprints are close and ``1 - edit distance / longer length`` is
    at least ``min_similarity``. With ``exact``, fingerprints are ignored, which finds every match but takes quadratic
    time. Each connected component keeps its first occurrence, ordered by ``doc_id`` (nulls first), text hash and
    position. Lines containing only punctuation and whitespace are always retained.

    Null texts stay null, texts and lines are never truncated, and rows with the same id and text are returned once.
    Empty input returns no rows. Other columns are ignored, and tile sizes never affect results.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    with Scratch() as scratch, freeing_shuffles(docs.sparkSession):
        aggregations = {
            "first": f"min({_LINE_LOCATION})",
            "size": "any_value(size)",
            "fingerprint": "any_value(fingerprint)",
        }
        distinct_lines = summarize(
            _extract_line_occurrences(docs), ["digest"], aggregations
        )
        lines = scratch.store(
            distinct_lines.withColumn("line_id", F.monotonically_increasing_id())
        )
        if exact:
            candidates = lines.withColumn("neighbourhood", F.lit(0))
        else:
            components = find_connected_components(
                build_similarity_forest(lines, min_similarity, tile_rows, scratch)
            )
            candidates = scratch.store(
                lines.join(components.toDF("line_id", "neighbourhood"), "line_id")
            )
        candidate_texts = _attach_line_texts(candidates, docs, scratch)
        edges = scratch.store(
            similar_forest(
                candidate_texts,
                min_similarity,
                FINGERPRINT_BITS if exact else MAX_DISTANCE,
                tile_lines,
            )
        )

        grouped = scratch.store(
            with_component(
                candidates.select("first", "line_id"), "line_id", edges, "group"
            )
        )
        near_duplicates = with_group_aggregates(
            grouped, ["group"], {"keeper": "min(first)"}
        ).filter("first != keeper")
        retained_positions = materialize(
            _collect_retained_positions(lines, near_duplicates)
        )
    return _filter_document_lines(docs, retained_positions)


def normalise_lines(lines: pa.Array) -> list[bytes]:
    """Lowercase each line, collapse runs of ASCII punctuation and whitespace to one space, and trim it."""
    joined = b"\n".join(
        [
            *pc.utf8_lower(lines)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False),
            b"",
        ]
    )
    data = np.frombuffer(joined.translate(_SEPARATORS_TO_SPACES), np.uint8)
    is_space = data == ord(" ")
    is_space[1:] &= is_space[:-1].copy()
    return [line.strip(b" ") for line in data[~is_space].tobytes().split(b"\n")[:-1]]


def similar_forest(
    lines: DataFrame, min_similarity: float, max_distance: int, tile_lines: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all similar pairs within each ``neighbourhood``.

    ``lines`` must already be materialized.
    """
    num_shards = max(
        math.ceil(4 * lines.count() / tile_lines), get_parallelism(lines.sparkSession)
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = (
            tile.sort_by([("size", "ascending"), ("line_id", "ascending")])
            .combine_chunks()
            .to_batches()[0]
        )
        words = to_uint64_words(tile["fingerprint"])
        sizes = tile["size"].to_numpy()
        are_similar = EditSimilarityMatcher(
            [line.decode(errors="replace") for line in to_utf8_bytes(tile["line"])],
            min_similarity,
        )

        def are_within_max_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return hamming_distances(words, a, b) <= max_distance

        def is_match(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            matches = are_within_max_distance(a, b)
            matches[matches] = are_similar(a[matches], b[matches])
            return matches

        forest = SpanningForest(len(tile))
        window_ends = np.searchsorted(sizes, sizes / min_similarity + 1e-6, "right")
        neighbourhoods = np.unique_inverse(tile["neighbourhood"].to_numpy())[1]
        forest.link_buckets(
            neighbourhoods,
            window_ends,
            is_match,
            costly=True,
            may_link=are_within_max_distance,
        )
        a, b = tile["line_id"].to_numpy()[forest.links]
        return pa.table({"a": a, "b": b})

    sharded = lines.selectExpr(
        "*", f"pmod(xxhash64(neighbourhood), {num_shards}) AS shard"
    )
    tiles = assign_tiles(sharded, ["shard"], "line_id", tile_lines).repartition(
        num_shards, "shard", "tile"
    )
    return tiles.groupBy("shard", "tile").applyInArrow(
        verify_tile, "a bigint, b bigint"
    )


def _split_lines(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all lines in a batch, with each line's row index and position within that row."""
    lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
    return lines.flatten(), *expand(lines.value_lengths().to_numpy())


def _hash_lines(lines: list[bytes]) -> pa.Array:
    return pa.array(map(xxhash.xxh3_128_digest, lines), pa.binary(), size=len(lines))


def _extract_line_occurrences(docs: DataFrame) -> DataFrame:
    """Return one row per non-empty normalised line, with its ``digest`` and its ``size`` in code points."""

    def compute_line_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 4 * SLICE_BYTES):
            raw_lines, row_indices, positions = _split_lines(batch)
            lines = normalise_lines(raw_lines)
            sizes = np.array(
                [len(line.decode(errors="replace")) for line in lines], np.int32
            )
            columns = [
                *batch["doc_key"].take(row_indices).flatten(),
                positions.astype(np.int32),
                _hash_lines(lines),
                sizes,
            ]
            names = ["doc_id", "text_hash", "position", "digest", "size", "fingerprint"]
            yield pa.record_batch(
                [*columns, compute_line_fingerprints(lines)], names
            ).filter(sizes > 0)

    schema = "doc_id bigint, text_hash bigint, position int, digest binary, size int, fingerprint binary"
    return map_texts(select_keyed_texts(docs), compute_line_features, schema)


def _attach_line_texts(
    lines: DataFrame, docs: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add the normalised ``line`` text from each line's first occurrence.

    A bitmap filter on those locations keeps other lines out of the shuffle.
    """
    with hash_filter(
        lines.selectExpr("first.text_hash ^ first.position AS place"), "place"
    ) as location_filter:

        def fetch_line_texts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches, 16 * SLICE_BYTES):
                raw_lines, row_indices, positions = _split_lines(batch)
                location_hashes = (
                    batch["doc_key"].field("text_hash").to_numpy()[row_indices]
                    ^ positions
                )
                selected_lines = normalise_lines(
                    raw_lines.take(location_filter.passing(location_hashes))
                )
                yield pa.record_batch(
                    {
                        "digest": _hash_lines(selected_lines),
                        "line": pa.array(selected_lines, pa.binary()),
                    }
                )

        texts = first_per_group(
            map_texts(
                select_keyed_texts(docs), fetch_line_texts, "digest binary, line binary"
            ),
            ["digest"],
            ["digest"],
        )
        columns = ("line_id", "neighbourhood", "fingerprint", "size", "line")
        return scratch.store(texts.join(lines, "digest").select(*columns))


def _collect_retained_positions(
    lines: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Collect the positions of ``first`` occurrences for each ``doc_key``, excluding ``near_duplicates``."""
    locations = lines.select("first.*").union(near_duplicates.select("first.*"))
    # Bitmaps aggregate much faster than lists. A near-duplicate's location appears twice, so XOR clears its bit.
    group_keys = ["doc_id", "text_hash", "position & -64 AS start"]
    bitmaps = summarize(
        locations, group_keys, {"bits": "bit_xor(shiftleft(1L, position & 63))"}
    )
    positions_expr = "filter(sequence(start, start + length(bin(bits)) - 1), at -> getbit(bits, at - start) = 1)"
    return summarize(
        bitmaps,
        ["struct(doc_id, text_hash) AS doc_key"],
        {"kept": f"flatten(collect_list({positions_expr}))"},
    )


def _filter_document_lines(docs: DataFrame, retained_positions: DataFrame) -> DataFrame:
    """Filter each document to the lines at its ``kept`` positions, plus any lines that contain no words."""
    joined = wrap_distinct_docs(docs.select("doc_id", "text")).join(
        retained_positions, "doc_key", "left"
    )
    split_docs = joined.selectExpr("doc.*", "kept", r"split(doc.text, '\n') AS lines")
    positions_expr = "sequence(0, size(lines) - 1)"
    removed_expr = f"filter(array_except({positions_expr}, coalesce(kept, array())), at -> lines[at] RLIKE r'{_WORD_CHAR_PATTERN}')"
    filtered_text_expr = rf"array_join(transform(array_except({positions_expr}, removed), at -> lines[at]), '\n')"
    return split_docs.selectExpr(
        "*", f"if(text IS NULL, array(), {removed_expr}) AS removed"
    ).selectExpr(
        "doc_id",
        f"if(size(removed) = 0, text, {filtered_text_expr}) AS text",
        "bigint(if(text IS NULL, 0, size(lines))) AS n_lines",
        "bigint(size(removed)) AS n_removed",
    )
