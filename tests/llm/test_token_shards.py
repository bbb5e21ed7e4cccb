import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridshare.llm.corpus import get_tokenizer_path
from gridshare.llm.grammar import Grammar
from gridshare.llm.jobs import STREAM_TOKENIZER, write_token_shards
from gridshare.llm.token_shards import read_documents, read_range, write_token_stream
from gridshare.llm.tokenizing import BatchEncoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    random_text,
    read_rows,
)

EDGE_CASE_STRINGS = [
    *"aAsSéÉàÍßÿİΣJǅ̌́'.,!#_<|>1 \n\x0b\x1c  😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'re",
]


@pytest.fixture(scope="module", params=[STREAM_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return BatchEncoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(
        path
    )


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(STREAM_TOKENIZER))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
    )
)
def test_batch_encoding_matches_per_text_encoding(encoders, texts):
    batch_encoder, tokenizer = encoders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert (
        batch_encoder.encode(pa.array(["skipped", *texts], pa.string())[1:]).to_pylist()
        == expected
    )


@given(
    st.lists(st.lists(st.integers(0, 3), min_size=1, max_size=5), min_size=1),
    st.integers(1, 40),
    st.data(),
)
def test_grammar_round_trips_any_range(phrases, repeats, data):
    ids = np.array([value * 30_000 for phrase in phrases for value in phrase * repeats])
    grammar = Grammar.from_bytes(**Grammar.compress(ids).to_bytes())
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("distinct", [1, 100, 65_000, 70_000])
def test_compresses_repeats_at_both_symbol_widths(distinct):
    ids = np.arange(490_000) % distinct
    grammar = Grammar.from_bytes(**Grammar.compress(ids).to_bytes())
    assert np.array_equal(grammar.expand(0, len(ids)), ids)
    assert len(grammar.sequence) < 50


def test_uses_16_bit_symbols_when_wider_symbols_increase_size():
    ids = np.concatenate([np.arange(65_000), np.arange(30_000) % 3000])
    grammar = Grammar.from_bytes(**Grammar.compress(ids).to_bytes())
    assert grammar.sequence.itemsize == 2 and np.array_equal(
        grammar.expand(0, len(ids)), ids
    )


def test_round_trip_and_random_access_over_many_shards(
    spark, tmp_path, many_partitions
):
    rng = random.Random(0)
    rows = [
        (rng.randrange(-500, 500), random_text(rng, rng.randrange(80)))
        for _ in range(200)
    ]
    rows += [*EDGE_CASE_ROWS, (7000, random_text(rng, 30_000))]
    write_token_stream(
        documents(spark, rows),
        str(tmp_path),
        get_tokenizer_path(STREAM_TOKENIZER),
        1,
        shard_tokens=2000,
    )
    stored_rows = read_documents(spark, str(tmp_path)).orderBy("start").collect()
    encoded_docs = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    assert [row.doc_id for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, encoded_docs))
    )
    expected = zip(
        (doc_id for doc_id, _ in rows), reference_token_ids(text for _, text in rows)
    )
    assert in_order(zip((row.doc_id for row in stored_rows), encoded_docs)) == in_order(
        expected
    )

    stream = [token_id for token_ids in encoded_docs for token_id in token_ids]
    for start, stop in (
        (0, 0),
        (0, 1),
        (1990, 25_000),
        (len(stream) - 3, len(stream) + 9),
    ):
        chunks = sorted(read_range(spark, str(tmp_path), start, stop).collect())
        assert [token_id for chunk in chunks for token_id in chunk.ids] == stream[
            start:stop
        ]


def test_empty_corpus_writes_no_documents(spark, tmp_path):
    write_token_stream(
        documents(spark, []), str(tmp_path), get_tokenizer_path(STREAM_TOKENIZER), 1
    )
    assert read_documents(spark, str(tmp_path)).collect() == []


def test_sample_corpus_matches_reference(spark, small_region):
    doc_ids, texts = zip(
        *sorted(read_rows(small_region, "documents", "doc_id", "text"))
    )
    encoded_docs = reference_token_ids(texts)
    checksums = [
        zlib.crc32(np.array(token_ids, "<u4").tobytes()) for token_ids in encoded_docs
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, encoded_docs), initial=0),
        map(len, encoded_docs),
        checksums,
    )
    assert in_order(write_token_shards(spark, small_region).collect()) == in_order(
        expected
    )
