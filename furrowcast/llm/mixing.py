"""Resample a corpus to target domain weights using soft domain membership.

A document with t tokens, domain probabilities p and sampling rate r contributes r * t * p tokens to
the domains. The rates solve a least-squares problem, fitted by accelerated projected gradient
descent with one aggregation over the corpus per iteration. A rate depends only on the document's
probabilities and a small history of residuals that tasks replay, so no per-document state is
stored and the corpus is not shuffled.
"""

import logging
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, explode, floor, lit

from furrowcast.columns import DEFAULT_SEED
from furrowcast.functions.draws import uniform
from furrowcast.learning.matrices import matrix_to_arrow
from furrowcast.llm.batches import text_udf
from furrowcast.llm.domains import DomainClassifier
from furrowcast.llm.frames import let, store, text_or_empty, unused_name, with_fields

log = logging.getLogger(__name__)

_MEMBERSHIP_SCHEMA = "n_tokens long, posteriors array<double>"
# Stop early when a step changes every domain share by less than this fraction of the tolerance.
_MIN_STEP = 0.01


@dataclass(frozen=True)
class MixSettings:
    """Token budget and solver settings for domain mixing.

    The output has `budget` times as many tokens as the corpus. Fitting stops when every domain's
    share is within `tolerance` of its target, or when the shares stop changing. Rates are unbounded
    unless `max_rate` is set. With `strict`, exceeding the tolerance raises an error.

    With noisy labels, every document gets a small probability for every domain. A tight tolerance
    on a zero-weight domain then also drops the valid documents that score highest for it.
    """

    budget: float = 1.0
    max_rate: float = math.inf
    tolerance: float = 0.005
    strict: bool = False
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_rate:
            raise ValueError(f"The budget must be above 0 and at most {self.max_rate}")
        if not self.tolerance > 0:
            raise ValueError("The tolerance must be above 0")


@dataclass(frozen=True)
class DescentState:
    """Gradient descent history, stored as the scaled token excess per domain at each step.

    `miss` is the maximum absolute error between a domain's share and its target after these steps.
    """

    settings: MixSettings
    residuals: tuple[np.ndarray, ...] = ()
    miss: float = 0.0

    def replay(self, posteriors: np.ndarray) -> np.ndarray:
        """Replay the steps and return two rows: current rates and momentum lookahead rates."""
        rates = lookahead = np.full(len(posteriors), float(self.settings.budget))
        for step, residual in enumerate(self.residuals):
            previous = rates
            rates = np.clip(
                lookahead - posteriors @ residual, 0, self.settings.max_rate
            )
            lookahead = rates + step / (step + 3) * (rates - previous)
        return np.stack([rates, lookahead])


def mixing_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Add `n_tokens`, `posteriors`, the most likely `domain`, `rate` and `n_copies` to `docs`.

    `targets` maps the classifier's domains to weights; omitted domains get weight 0. Tokens are
    words. `n_copies` is the rate stochastically rounded using a document hash, so it equals the
    rate in expectation. Null texts and texts without words get rate 0, and duplicate rows count
    separately. Texts are never truncated, and ties go to the first domain.

    Infeasible targets produce the closest achievable mix. Every row includes `target_miss`, the
    maximum absolute error in any domain's expected share.
    """
    shares = _target_shares(classifier, targets)

    def classify_batch(texts: pa.Array) -> pa.RecordBatch:
        n_tokens, posteriors = classifier.classify(texts)
        return pa.record_batch(
            {"n_tokens": n_tokens, "posteriors": matrix_to_arrow(posteriors)}
        )

    classify = text_udf(
        lambda texts: classify_batch(texts).to_struct_array(), _MEMBERSHIP_SCHEMA
    )
    classified = docs.select(classify(text_or_empty()).alias("found")).select("found.*")
    state = fit_rates(store(classified, "posteriors"), shares, settings)

    def add_rates(texts: pa.Array) -> pa.Array:
        batch = classify_batch(texts)
        n_tokens, posteriors = _batch_to_arrays(batch, len(shares))
        domain = pa.array(classifier.domains).take(posteriors.argmax(axis=1))
        rate = pa.array(np.where(n_tokens > 0, state.replay(posteriors)[0], 0))
        return (
            batch.append_column("domain", domain)
            .append_column("rate", rate)
            .to_struct_array()
        )

    rate_struct = text_udf(
        add_rates, f"{_MEMBERSHIP_SCHEMA}, domain string, rate double"
    )(text_or_empty())
    rounding_offset = uniform(settings.seed, "mix", ["doc_id", "text"], 0, 1)

    def add_sampling_fields(result: Column) -> Column:
        with_copies = result.withField(
            "n_copies", floor(result["rate"] + rounding_offset)
        )
        return with_copies.withField("target_miss", lit(state.miss))

    return with_fields(docs, let(rate_struct, add_sampling_fields))


def repeat_rows(rates_df: DataFrame) -> DataFrame:
    """Build the resampled corpus by repeating each row from `mixing_rates` `n_copies` times."""
    copy_col = unused_name(rates_df, "copy")
    copies = array_repeat(lit(True), col("n_copies").cast("int"))
    return rates_df.withColumn(copy_col, explode(copies)).drop(copy_col)


def fit_rates(
    memberships: DataFrame, shares: np.ndarray, settings: MixSettings
) -> DescentState:
    """Fit sampling rates for materialized (n_tokens, posteriors) rows to match domain `shares`.

    Rates start uniform and distances between them are token-weighted, so long and short documents
    are treated equally. Each domain's squared error is divided by the larger of its current and
    target token counts, which makes a step size of 1 stable.
    """
    state = DescentState(settings)
    expected, lookahead = _domain_tokens(memberships, state, len(shares))
    if not (total := expected.sum()):
        return state
    target = shares * total
    scale = np.maximum(np.maximum(expected, target) / settings.budget, 1)
    abs_tol, delta = settings.tolerance * total, total
    while (
        max_error := np.abs(expected - target).max()
    ) > abs_tol and delta >= _MIN_STEP * abs_tol:
        state = replace(
            state, residuals=(*state.residuals, (lookahead - target) / scale)
        )
        previous, (expected, lookahead) = expected, _domain_tokens(
            memberships, state, len(shares)
        )
        delta = np.abs(expected - previous).max()
    log.info("Fitted the rates in %d steps", len(state.residuals))
    if max_error > abs_tol:
        message = (
            f"The closest mix found misses a domain's share by {max_error / total:.3f}"
        )
        if settings.strict:
            raise ValueError(message)
        log.warning(message)
    return replace(state, miss=float(max_error / total))


def _domain_tokens(
    memberships: DataFrame, state: DescentState, n_domains: int
) -> np.ndarray:
    """Return expected token counts per domain under the current and lookahead rates of `state`."""
    names = [f"sum_{i}" for i in range(2 * n_domains)]

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_tokens, posteriors = _batch_to_arrays(batch, n_domains)
            tokens = (state.replay(posteriors) * n_tokens) @ posteriors
            yield pa.record_batch([[value] for value in tokens.flat], names)

    sums = memberships.mapInArrow(
        partial_sums, ", ".join(f"{name} double" for name in names)
    )
    return np.array([value or 0.0 for value in sums.groupBy().sum().first()]).reshape(
        2, n_domains
    )


def _batch_to_arrays(
    batch: pa.RecordBatch, n_domains: int
) -> tuple[np.ndarray, np.ndarray]:
    posteriors = batch["posteriors"].flatten().to_numpy().reshape(-1, n_domains)
    return batch["n_tokens"].to_numpy(), posteriors


def _target_shares(
    classifier: DomainClassifier, targets: Mapping[str, float]
) -> np.ndarray:
    if unknown := set(targets) - set(classifier.domains):
        raise ValueError(
            f"The classifier does not know the domain(s) {', '.join(sorted(unknown))}"
        )
    weights = np.array([targets.get(domain, 0) for domain in classifier.domains], float)
    if not (np.isfinite(weights).all() and weights.min() >= 0 and weights.sum() > 0):
        raise ValueError(
            "Target weights must be finite, none negative and not all zero"
        )
    return weights / weights.sum()
