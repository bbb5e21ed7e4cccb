import math
import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest

from gridshare.llm import quality
from gridshare.llm.jobs import train_quality_classifier, score_quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    random_text,
    read_rows,
    words,
)


def make_synthetic_text(rng, is_high_quality):
    return (
        random_text(rng, 60) if is_high_quality else "!! ".join(words(rng, 60)).upper()
    )


def test_held_out_accuracy(spark, large_region):
    labels = dict(read_rows(large_region, "labels", "doc_id", "quality"))
    scored = score_quality(spark, large_region).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    for label in (0, 1):
        held_out = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rng = random.Random(0)
    docs = documents(
        spark, [(doc_id, make_synthetic_text(rng, doc_id % 2)) for doc_id in range(30)]
    )
    models = []
    for flip in (0, 1):
        labels = [
            (i, i % 2 ^ (flip and zlib.crc32(str(i).encode()) % 3 == 1))
            for i in range(30)
        ]
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
            f"{tmp_path}/{flip}/labels.parquet"
        )
        models.append(train_quality_classifier(docs, f"{tmp_path}/{flip}"))
    assert np.array_equal(models[0].weights, models[1].weights)


def plain_features(text):
    punctuation = re.escape(string.punctuation)
    tokens = re.findall(f"[{punctuation}]+|[^{punctuation}{string.whitespace}]+", text)

    def classify_char(char):
        return char in string.digits, char in string.ascii_uppercase

    shapes = [
        (
            token
            if token[0] in string.punctuation
            else (classify_char(token[0]), classify_char(token[-1]), token == prev)
        )
        for prev, token in zip([None, *tokens], tokens)
    ]
    ngram_specs = [("token", tokens, n) for n in (1, 2)] + [
        ("shape", shapes, n) for n in (2, 4, 8)
    ]
    ngrams = {
        (name, *sequence[i : i + n])
        for name, sequence, n in ngram_specs
        for i in range(len(sequence) - n + 1)
    }
    return ngrams | {int(math.log2(len(tokens) + 1))}


def test_features_ratios_and_margins_match_reference():
    rng = random.Random(0)
    texts = [make_synthetic_text(rng, n % 2)[:40] + f" Q{n % 3}" for n in range(12)]
    labels = np.tile([-1.0, 1.0], 6)
    vocabulary = list(set().union(*map(plain_features, texts)))
    presence = np.array(
        [
            [term in doc_features for term in vocabulary]
            for doc_features in map(plain_features, texts)
        ]
    )
    ratios = np.log(presence[1::2].mean(axis=0) + 1 / 6) - np.log(
        presence[::2].mean(axis=0) + 1 / 6
    )
    weights, bias = quality.dual_coordinate_descent(
        list(map(np.flatnonzero, presence)), labels, ratios, 1.0
    )
    expected = (presence * ratios) @ weights / np.linalg.norm(
        presence * ratios, axis=1
    ) + bias

    features, counts = quality.extract_ngram_features(pa.array(texts))
    examples = np.split(features, np.cumsum(counts)[:-1])
    hashed_ratios = quality.log_count_ratios(examples, labels)
    model = quality.QualityModel(
        hashed_ratios,
        *quality.dual_coordinate_descent(examples, labels, hashed_ratios, 1.0),
    )
    assert counts.tolist() == presence.sum(axis=1).tolist()
    assert model.margins(features, counts) == pytest.approx(expected)


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    presence = rng.random((60, 10)) < 0.5
    labels = np.where(presence[:, 0] ^ (rng.random(60) < 0.1), 1.0, -1.0)
    ratios = rng.normal(size=10) + 2
    scaled = presence * ratios
    inputs = (
        np.column_stack(
            [scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.ones(60)]
        )
        * labels[:, None]
    )

    def loss(weights):
        return weights @ weights / 2 + np.maximum(1 - inputs @ weights, 0).sum()

    reference_weights = np.zeros(11)
    for step in range(1, 20_000):
        reference_weights -= (
            reference_weights - inputs[inputs @ reference_weights < 1].sum(axis=0)
        ) / step
    fitted_weights = np.append(
        *quality.dual_coordinate_descent(
            list(map(np.flatnonzero, presence)), labels, ratios, 1.0
        )
    )
    assert loss(fitted_weights) == pytest.approx(loss(reference_weights), rel=0.02)


def test_features_are_independent_of_other_texts_in_batch():
    texts = pa.array(["so so", "so", None, "", "!!", "A b. C d, e 1 2 3 4 5"])
    features, counts = quality.extract_ngram_features(texts)
    unbatched = [
        quality.extract_ngram_features(texts[i : i + 1])[0] for i in range(len(texts))
    ]
    assert features.tolist() == np.concatenate(
        unbatched
    ).tolist() and counts.tolist() == list(map(len, unbatched))


def test_filter_handles_edge_cases_with_bounded_training_sample(spark):
    rng = random.Random(1)
    rows = [(doc_id, make_synthetic_text(rng, doc_id % 4)) for doc_id in range(200)]
    rows += [*EDGE_CASE_ROWS, (9100, random_text(rng, 100_000))]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(150)] * 2 + [
        (None, 0),
        (151, None),
        (-5, 0),
    ]
    docs = documents(spark, rows)
    model = quality.fit_quality_model(
        docs, spark.createDataFrame(labels, "doc_id long, label int"), 100, 10_000
    )
    filtered_df = quality.filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    ids = [row.doc_id for row in filtered_df.collect()]
    assert {doc_id for doc_id in range(200) if doc_id in ids} == {
        doc_id for doc_id in range(200) if doc_id % 4
    }
    assert ids.count(9004) == 2 and None in ids and 9100 in ids
    scores = dict(docs.select("doc_id", model.score("text")).collect())
    assert scores[9001] == scores[9002] == scores[9003]


@pytest.mark.parametrize(
    ("labels", "kept"), [([], 8), ([(9004, 1)], 8), ([(9004, 0)], 0)]
)
def test_handles_empty_or_single_class_labels(spark, labels, kept):
    docs = documents(spark, EDGE_CASE_ROWS)
    model = quality.fit_quality_model(
        docs, spark.createDataFrame(labels, "doc_id long, label int")
    )
    assert quality.filter_by_quality(docs, model).count() == kept
    assert (
        in_order(quality.filter_by_quality(documents(spark, []), model).collect()) == []
    )
