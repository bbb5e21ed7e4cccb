import random

import numpy as np
import pytest

from gridshare.llm import jobs
from gridshare.llm.mixing import (
    compute_domain_posteriors,
    fit_domain_model,
    compute_mixing_rates,
    resample,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    random_text,
    read_rows,
)

VOCABULARIES = {
    "code": SYLLABLES[:3],
    "it's news": SYLLABLES[3:6],
    "web": SYLLABLES[6:9],
}
TARGETS = {"code": 3, "it's news": 3, "web": 4, "unseen": 5}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (random_text(rng, 100, vocabulary), domain)
        for domain, vocabulary in VOCABULARIES.items()
        for _ in range(10)
    ]
    rows += [(None, "web"), ("no domain", None), ("no target", "other")]
    return fit_domain_model(
        spark.createDataFrame(rows, "text string, domain string"), list(TARGETS)
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    vocabulary_pairs = (
        rng.choices(list(VOCABULARIES.values()), [1, 2, 7], k=2) for _ in range(1500)
    )
    rows = [
        (
            doc_id,
            " ".join(
                random_text(rng, rng.randint(2, 9), vocabulary) for vocabulary in pair
            ),
        )
        for doc_id, pair in enumerate(vocabulary_pairs)
    ]
    return documents(spark, rows + EDGE_CASE_ROWS)


def tokens_by_domain(rows, rate_fn):
    return sum(
        row.n_rows * row.n_tokens * rate_fn(row) * np.array(row.posteriors)
        for row in rows
    )


@pytest.mark.parametrize(("budget", "max_rate"), [(1.0, 4.0), (0.3, 1.0)])
def test_expected_token_counts_match_targets(docs, model, budget, max_rate):
    rates = compute_mixing_rates(docs, model, TARGETS, budget, max_rate)
    rows = rates.collect()
    target_tokens = (
        budget
        * sum(len((row.text or "").encode().split()) for row in docs.collect())
        * np.array([0.3, 0.3, 0.4])
    )
    assert tokens_by_domain(rows, lambda row: row.rate) == pytest.approx(
        target_tokens, rel=1e-3
    )
    assert tokens_by_domain(rows, lambda row: row.copies) == pytest.approx(
        target_tokens, rel=0.15
    )
    assert all(
        0 <= row.rate <= max_rate and abs(row.copies - row.rate) < 1 for row in rows
    )
    assert sum(max(row.posteriors) < 0.9 for row in rows) > 100

    resampled = resample(docs, rates)
    assert resampled.columns == docs.columns and resampled.count() == sum(
        row.n_rows * row.copies for row in rows
    )


def test_infeasible_targets_yield_closest_feasible_mix(docs, model, caplog):
    rows = compute_mixing_rates(
        docs, model, {"code": 1.0}, budget=1.0, max_rate=2.0
    ).collect()
    assert "out of reach" in caplog.text
    assert all(row.rate == 2 for row in rows if row.posteriors[0] > 0.99)
    assert all(row.rate < 0.05 for row in rows if row.posteriors[0] < 1e-4)


def test_posteriors_for_edge_case_rows(spark, model):
    long_text = random_text(random.Random(2), 200_000, VOCABULARIES["code"])
    rows = compute_domain_posteriors(
        documents(spark, [*EDGE_CASE_ROWS, (1, long_text)]), model
    ).collect()
    rows_by_id = {row.doc_key.doc_id: row for row in rows}
    assert len(rows) == 8 and (
        rows_by_id[9004].n_rows,
        rows_by_id[9004].n_tokens,
        rows_by_id[None].n_tokens,
    ) == (2, 6, 7)
    assert (
        rows_by_id[9001].posteriors
        == rows_by_id[9002].posteriors
        == pytest.approx([1 / 3] * 3)
    )
    assert rows_by_id[1].posteriors == pytest.approx([1, 0, 0])


def test_empty_corpus_and_empty_training_set(spark, model):
    assert compute_mixing_rates(documents(spark, []), model, TARGETS).collect() == []
    empty_model = fit_domain_model(
        spark.createDataFrame([], "text string, domain string"), list(TARGETS)
    )
    assert {
        row.rate
        for row in compute_mixing_rates(
            documents(spark, EDGE_CASE_ROWS), empty_model, TARGETS, budget=0.5
        ).collect()
    } == {0.5}


def test_posteriors_use_no_python_udfs(docs, model):
    plan = (
        compute_domain_posteriors(docs, model)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    ("counts", "spanish"),
    [((380, 45, 45, 30), 0.14), ((230, 135, 134, 1), 4 / 500), ((230, 135, 135, 0), 0)],
)
def test_job_meets_token_budget_with_rare_or_missing_language(
    spark, tmp_path, caplog, counts, spanish
):
    rng = random.Random(3)
    langs = list(jobs.MIX_TARGETS)
    doc_languages = enumerate(np.repeat(range(4), counts).tolist())
    input_rows = [
        (
            doc_id,
            random_text(rng, 80, SYLLABLES[4 * lang_index : 4 * lang_index + 4]),
            langs[lang_index],
        )
        for doc_id, lang_index in doc_languages
    ]
    corpus = spark.createDataFrame(input_rows, "doc_id long, text string, lang string")
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    corpus.selectExpr("doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = jobs.mix_domains(spark, str(tmp_path)).collect()
    total_rate = sum(row.rate for row in rows)
    shares = {
        lang: sum(row.rate * row[f"p_{lang}"] for row in rows) / total_rate
        for lang in langs
    }
    expected = {
        lang: share * (1 - spanish) / 0.86 for lang, share in jobs.MIX_TARGETS.items()
    } | {"es": spanish}
    assert shares == pytest.approx(expected, abs=1e-3) and total_rate == pytest.approx(
        len(rows), rel=1e-3
    )
    assert max(row.copies for row in rows) <= 4 and ("out of reach" in caplog.text) == (
        spanish < 0.14
    )
    report = jobs.report_mix(spark, str(tmp_path)).collect()
    assert {row.domain: row.mixed_share for row in report} == pytest.approx(shares)
    assert {row.missed for row in report} == {spanish < 0.14}


def test_posteriors_and_rates_match_numpy_reference(spark):
    rng = random.Random(4)
    word_weights = {"a": [5, 3, 1, 1], "b": [1, 5, 3, 1], "c": [1, 1, 2, 6]}

    def generate_texts(domains):
        return [
            " ".join(rng.choices("wxyz", word_weights[domain], k=rng.randint(20, 60)))
            for domain in domains
        ]

    def count_words(texts):
        return np.array(
            [[text.count(word) for word in "wxyz"] for text in texts], float
        )

    labels = "aaaabbbcc"
    train_texts = generate_texts(labels)
    corpus = generate_texts("aaaaaabbbc" * 10)
    word_counts = np.array(
        [
            count_words(train_texts)[[label == domain for label in labels]].sum(axis=0)
            for domain in word_weights
        ]
    )
    log_likelihoods = np.log(
        word_counts / word_counts.sum(axis=1, keepdims=True)
        + 1 / (word_counts.sum(axis=1).min() + 1)
    )
    token_counts = count_words(corpus).sum(axis=1)
    posteriors = np.exp(
        count_words(corpus) @ log_likelihoods.T / np.sqrt(token_counts)[:, None]
    ) * [4, 3, 2]
    posteriors /= posteriors.sum(axis=1, keepdims=True)
    rates = np.ones(len(corpus))
    target_shares = np.array([0.4, 0.4, 0.2])
    for _ in range(5000):
        rates = np.clip(
            rates
            - posteriors
            @ (rates * token_counts @ posteriors / token_counts.sum() - target_shares),
            0,
            4,
        )

    domain_model = fit_domain_model(
        spark.createDataFrame(zip(train_texts, labels), "text string, domain string"),
        list(word_weights),
    )
    result = compute_mixing_rates(
        documents(spark, list(enumerate(corpus))),
        domain_model,
        dict(zip(word_weights, target_shares)),
    )
    rows = sorted(result.collect())
    assert np.array([row.posteriors for row in rows]) == pytest.approx(posteriors)
    assert [row.rate for row in rows] == pytest.approx(rates, abs=1e-3)


def test_derived_budget_meets_targets_with_multi_domain_documents(docs, model):
    rows = compute_mixing_rates(
        docs, model, TARGETS, budget=None, max_rate=1.0
    ).collect()
    sampled_tokens = tokens_by_domain(rows, lambda row: row.rate)
    available_tokens = tokens_by_domain(rows, lambda row: 1)
    assert sampled_tokens / sampled_tokens.sum() == pytest.approx(
        [0.3, 0.3, 0.4], abs=1e-3
    )
    assert sampled_tokens[0] > available_tokens[0] / 2


def test_job_classifies_and_rebalances_languages_in_sample_corpus(spark, medium_region):
    languages = dict(read_rows(medium_region, "documents", "doc_id", "lang"))
    labelled = dict(read_rows(medium_region, "labels", "doc_id", "quality"))
    rows = jobs.mix_domains(spark, medium_region).collect()
    assert len(rows) == len(languages)
    assert (
        np.mean(
            [
                row.domain == languages[row.doc_id]
                for row in rows
                if row.doc_id not in labelled
            ]
        )
        > 0.95
    )
    total_tokens = sum(row.n_tokens * row.rate for row in rows)
    assert total_tokens == pytest.approx(sum(row.n_tokens for row in rows), rel=1e-3)
    shares = {
        lang: sum(row.n_tokens * row.rate * row[f"p_{lang}"] for row in rows)
        / total_tokens
        for lang in jobs.MIX_TARGETS
    }
    assert shares == pytest.approx(jobs.MIX_TARGETS, abs=1e-3)
