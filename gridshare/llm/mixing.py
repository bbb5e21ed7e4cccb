"""Resamples a corpus to match target domain shares, using soft assignments of documents to domains.

A Naive Bayes classifier, fitted on a labelled table, computes each document's domain posteriors. Projected gradient
descent then finds per-document sampling rates such that each domain's expected token count meets its target. Documents
are processed only with built-in Spark functions.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshare.llm.corpus import select_keyed_texts, wrap_docs
from gridshare.operators.groups import (
    attach_totals,
    compute_grand_totals,
    alias_exprs,
    summarize,
)
from gridshare.sources.tables import Scratch, materialize

log = logging.getLogger(__name__)

# Number of feature hashing buckets for words, which bounds the size of the broadcast model.
WORD_BUCKETS = 1 << 16

# Rates are recomputed by replaying the gradient steps since the last checkpoint. Checkpoint after this many steps.
STEPS_PER_CHECKPOINT = 12

# A domain misses its target if its share deviates from it by more than this.
TARGET_MISS_TOLERANCE = 0.005

_WORDS_SQL = r"regexp_extract_all(text, '\\S+', 0)"
_WORD_BUCKET_SQL = f"pmod(xxhash64(word), {WORD_BUCKETS})"


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes model: ``domains``, their log priors, and log likelihoods ``w0``, ``w1`` ... per word bucket."""

    domains: Sequence[str]
    log_priors: Sequence[float]
    likelihoods: DataFrame


def fit_domain_model(labelled: DataFrame, domains: Sequence[str]) -> DomainModel:
    """Fit a Naive Bayes model on ``labelled`` (``text``, ``domain``) for the ``domains`` that have training examples.

    Rows with an unlisted or null domain are ignored. With no examples, all documents are assigned to the first domain.
    """
    words = labelled.filter(F.col("domain").isin(*domains)).selectExpr(
        "domain", f"posexplode({_WORDS_SQL}) AS (position, word)"
    )
    with Scratch() as scratch:
        count_exprs = {"words": "count(*)", "texts": "count_if(position = 0)"}
        counts = scratch.store(
            summarize(words, ["domain", f"{_WORD_BUCKET_SQL} AS bucket"], count_exprs)
        )
        totals = summarize(
            counts, ["domain"], {"words": "sum(words)", "texts": "sum(texts)"}
        )
        domain_stats = sorted(totals.collect()) or [(domains[0], 0, 1)]
        # Add the same smoothing term to every domain's word frequencies, so rare words do not favour small domains.
        smoothing = 1 / (min(num_words for _, num_words, _ in domain_stats) + 1)
        frequencies = (
            F.sum(F.when(F.col("domain") == name, F.col("words") / max(num_words, 1)))
            for name, num_words, _ in domain_stats
        )
        log_likelihood_cols = (
            F.log(F.coalesce(frequency, F.lit(0)) + smoothing).alias(f"w{index}")
            for index, frequency in enumerate(frequencies)
        )
        likelihoods = materialize(counts.groupBy("bucket").agg(*log_likelihood_cols))
    return DomainModel(
        [name for name, _, _ in domain_stats],
        np.log([num_texts for _, _, num_texts in domain_stats]).tolist(),
        likelihoods,
    )


def compute_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return the row count ``n_rows``, ``n_tokens`` and ``posteriors`` (in model domain order) for each ``doc_key``.

    Text is tokenized on whitespace. Words in a text are far from independent, so their summed log likelihood is
    divided by the square root of the token count. Null or blank texts fall back to the priors.
    """
    domain_indices = range(len(model.domains))
    words = select_keyed_texts(docs).select("doc_key.*", "text")
    words = words.selectExpr(
        "doc_id", "text_hash", f"posexplode_outer({_WORDS_SQL}) AS (position, word)"
    )
    word_likelihoods = words.withColumn(
        "bucket", F.expr(f"if(word IS NULL, -1, {_WORD_BUCKET_SQL})")
    ).join(F.broadcast(model.likelihoods), "bucket", "left")
    count_exprs = {
        "n_rows": "count_if(position IS NULL OR position = 0)",
        "words": "count(position)",
    }
    doc_totals = summarize(
        word_likelihoods,
        ["doc_id", "text_hash"],
        count_exprs | {f"w{index}": f"sum(w{index})" for index in domain_indices},
    )
    logit_exprs = (
        f"{prior!r}D + coalesce(w{index} / sqrt(words * n_rows), 0)"
        for index, prior in enumerate(model.log_priors)
    )
    scored = doc_totals.selectExpr(
        "struct(doc_id, text_hash) AS doc_key",
        "n_rows",
        "words div n_rows AS n_tokens",
        f"array({', '.join(logit_exprs)}) AS logits",
    )
    with_odds = scored.selectExpr(
        "*", "transform(logits, logit -> exp(logit - array_max(logits))) AS odds"
    )
    posteriors_expr = "transform(odds, own -> own / aggregate(odds, 0D, (total, more) -> total + more)) AS posteriors"
    return with_odds.selectExpr("doc_key", "n_rows", "n_tokens", posteriors_expr)


def compute_mixing_rates(
    docs: DataFrame,
    model: DomainModel,
    targets: Mapping[str, float],
    budget: float | None = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Return the output of ``compute_domain_posteriors`` with a sampling ``rate`` and a number of ``copies``.

    ``copies`` is sampled deterministically by hash, with an expected value of ``rate``.

    The target size is ``budget`` times the corpus token count, allocated to the model's domains by ``targets``.
    Rates lie between 0 and ``max_rate``. If a domain falls short even at that rate, the shortfall is redistributed to
    the others in proportion to their targets, so it never shrinks the mix. Fitting stops when every domain's expected
    token count is within ``tolerance`` times the mix size of its adjusted target, or when the squared error stops
    decreasing. Missed targets are logged as a warning, and ``build_mix_report`` reports the achieved shares.

    Duplicate rows all count and get the same ``rate`` and ``copies``. Texts are never truncated, and null texts count
    as empty. Empty input returns no rows, and other columns are ignored regardless of their names.

    With ``budget=None``, the mix is as large as its scarcest domain allows. The budget starts at the minimum over
    domains of ``max_rate * share / target``, and decreases as downsampling other documents also removes tokens from
    that domain.
    """
    weights = np.array([targets.get(domain, 0.0) for domain in model.domains], float)
    if (
        weights.min() < 0
        or not weights.sum()
        or budget is not None
        and budget <= 0
        or max_rate <= 0
    ):
        raise ValueError(
            "Targets must not be negative, and their sum, the budget and the rate limit must be positive"
        )
    shares = weights / weights.sum()
    initial_rate = float(min(budget or max_rate, max_rate))
    with Scratch() as scratch:
        rates = scratch.store(
            compute_domain_posteriors(docs, model).withColumn(
                "rate", F.lit(initial_rate)
            )
        )
        overlap = _compute_overlap_matrix(rates, len(weights))
        mix_size = (budget or max_rate) * overlap.sum()
        # Measure errors in the inverse overlap metric, in which a step size of one cannot overshoot.
        inverse_overlap = np.linalg.pinv(overlap, rcond=1e-9, hermitian=True)
        expected_tokens, steps, previous_loss = (
            initial_rate * overlap.sum(axis=1),
            [],
            np.inf,
        )
        adjusted_shares = (
            shares
            if budget is None or not mix_size
            else _cap_and_redistribute_shares(
                shares, max_rate * overlap.sum(axis=1) / mix_size
            )
        )
        while mix_size:
            if budget is None:
                mix_size = min(
                    mix_size,
                    (expected_tokens[shares > 0] / shares[shares > 0]).min()
                    or mix_size,
                )
            if (
                np.abs(error := expected_tokens - mix_size * adjusted_shares).max()
                <= tolerance * mix_size
            ):
                break
            loss = error @ inverse_overlap @ error / mix_size**2
            if loss > 0.99 * previous_loss or not loss:
                break
            if len(steps) == STEPS_PER_CHECKPOINT:
                rates, steps = (
                    scratch.replace(
                        _apply_projected_gradient_steps(rates, steps, max_rate)
                    ),
                    [],
                )
            steps.append(inverse_overlap @ error)
            expected_tokens, previous_loss = (
                _sum_expected_tokens(
                    _apply_projected_gradient_steps(rates, steps, max_rate),
                    len(weights),
                ),
                loss,
            )
        achieved_shares = dict(
            zip(model.domains, (expected_tokens / (mix_size or 1)).round(4).tolist())
        )
        target_shares = {
            domain: weight / sum(targets.values()) for domain, weight in targets.items()
        }
        if mix_size and any(
            abs(achieved_shares.get(domain, 0) - share) > TARGET_MISS_TOLERANCE
            for domain, share in target_shares.items()
        ):
            log.warning(
                "The targets %s are out of reach; the domains get these shares of the budget: %s",
                target_shares,
                achieved_shares,
            )
        uniform_expr = f"shiftrightunsigned(xxhash64(doc_key, {seed}), 11) / {1 << 53}D"
        return materialize(
            _apply_projected_gradient_steps(rates, steps, max_rate).selectExpr(
                "*", f"int(floor(rate + {uniform_expr})) AS copies"
            )
        )


def resample(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` count from ``compute_mixing_rates``, preserving all columns."""
    sampled = wrap_docs(docs).join(
        rates.filter("copies > 0").select("doc_key", "copies"), "doc_key"
    )
    return sampled.selectExpr("doc", "explode(sequence(1, copies))").select("doc.*")


def build_mix_report(
    rates: DataFrame, model: DomainModel, targets: Mapping[str, float]
) -> DataFrame:
    """Report expected corpus and mix tokens, target and achieved shares, and a ``missed`` flag for each ``domain``."""
    domain_tokens = rates.select(
        "*", F.posexplode("posteriors").alias("number", "posterior")
    ).withColumns(
        {
            "domain": F.lit(list(model.domains))[F.col("number")],
            "tokens": F.expr("n_rows * n_tokens * posterior"),
        }
    )
    totals = summarize(
        domain_tokens,
        ["domain"],
        {"corpus_tokens": "sum(tokens)", "mixed_tokens": "sum(tokens * rate)"},
    )
    target_shares = [
        (domain, weight / sum(targets.values())) for domain, weight in targets.items()
    ]
    targets_df = rates.sparkSession.createDataFrame(
        target_shares, "domain string, target_share double"
    )
    report = materialize(targets_df.join(totals, "domain", "full").fillna(0))
    return (
        attach_totals(report, compute_grand_totals(report, {"size": "mixed_tokens"}))
        .selectExpr(
            "* EXCEPT (size)",
            "coalesce(try_divide(mixed_tokens, size), 0D) AS mixed_share",
        )
        .selectExpr(
            "*", f"abs(mixed_share - target_share) > {TARGET_MISS_TOLERANCE} AS missed"
        )
    )


def _cap_and_redistribute_shares(
    shares: np.ndarray, capacity: np.ndarray
) -> np.ndarray:
    """Cap each share at its capacity and redistribute the excess proportionally among the uncapped domains."""
    is_capped = np.zeros(len(shares), bool)
    while True:
        uncapped_shares = np.where(is_capped, 0, shares)
        adjusted_shares = np.where(
            is_capped,
            capacity,
            uncapped_shares
            * (1 - capacity[is_capped].sum())
            / (uncapped_shares.sum() or 1),
        )
        if not (adjusted_shares > capacity).any():
            return adjusted_shares
        is_capped |= adjusted_shares > capacity


def _compute_overlap_matrix(rates: DataFrame, num_domains: int) -> np.ndarray:
    """For each pair of domains, sum the documents' token counts weighted by the product of the two posteriors."""
    shares = rates.selectExpr(
        "n_rows * n_tokens AS tokens",
        "posteriors",
        "posexplode(posteriors) AS (domain, share)",
    )
    sum_exprs = {
        f"with{index}": f"sum(tokens * share * posteriors[{index}])"
        for index in range(num_domains)
    }
    overlap = np.zeros((num_domains, num_domains))
    for domain, *products in summarize(shares, ["domain"], sum_exprs).collect():
        overlap[domain] = products
    return overlap


def _sum_expected_tokens(rates: DataFrame, num_domains: int) -> np.ndarray:
    sum_exprs = {
        f"of{index}": f"sum(n_rows * n_tokens * rate * posteriors[{index}])"
        for index in range(num_domains)
    }
    return np.array(rates.selectExpr(*alias_exprs(sum_exprs)).first())


def _apply_projected_gradient_steps(
    rates: DataFrame, steps: Sequence[np.ndarray], max_rate: float
) -> DataFrame:
    """Apply each gradient descent step to ``rate``, clipping it to ``[0, max_rate]`` after every step."""
    rate_expr = "rate"
    for step in steps:
        gradient_expr = " + ".join(
            f"posteriors[{index}] * {float(value)!r}D"
            for index, value in enumerate(step)
        )
        rate_expr = f"least(greatest({rate_expr} - ({gradient_expr}), 0D), {float(max_rate)!r}D)"
    return rates.withColumn("rate", F.expr(rate_expr))
