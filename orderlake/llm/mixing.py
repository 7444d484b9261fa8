"""Resample a corpus to target domain weights using soft domain assignments.

A document with n tokens, posterior p and sampling rate r contributes an expected r * n * p[d]
tokens to domain d. The rates are fitted to the per-domain targets by least squares, using projected
gradient descent: take a gradient step, then clip to the allowed range.

Rates stay on the executors. Each iteration runs one aggregation that returns a total per domain,
and the resulting update is also a single value per domain.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from orderlake.llm.corpus import quoted_columns, join_ids, deduplicate_by_key, settle
from orderlake.llm.domains import fit_domains

log = logging.getLogger(__name__)

# A domain misses its target if the plan deviates by more than this fraction of all tokens.
MISSED_SHARE = 0.005
# Steps between materializations of the rates. Intermediate steps are replayed from the last one.
STEPS_PER_TABLE = 8


@dataclass(frozen=True)
class Mixture:
    """A sampling plan with target and expected token counts for each domain.

    ``plan`` has ``doc_id``, ``n_tokens``, ``posterior`` by domain, ``rate`` and ``copies``, the
    stochastically rounded rate. ``missed`` reports the deviation from any unreachable target.
    """

    plan: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]

    @property
    def missed(self) -> dict[str, float]:
        """Token surplus (positive) or shortfall (negative) of each domain that is off target."""
        tolerance = MISSED_SHARE * sum(self.targets.values())
        errors = {
            domain: self.expected[domain] - target
            for domain, target in self.targets.items()
        }
        return {
            domain: error for domain, error in errors.items() if abs(error) > tolerance
        }

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each document ``copies`` times, preserving all columns, including its id."""
        copies = self.plan.filter("copies > 0").select("doc_id", "copies")
        sampled = join_ids(deduplicate_by_key(docs), copies, "inner")
        doc_struct = struct(*quoted_columns(docs, "docs"))
        return sampled.select(inline(array_repeat(doc_struct, col("ids.copies"))))


def plan_mixture(
    docs: DataFrame,
    examples: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
) -> Mixture:
    """Plan a sample of ``total_tokens`` (default: the corpus size), allocated by ``weights``.

    ``examples`` is a labelled table with ``text`` and ``domain``. The weight of any domain missing
    from it is redistributed to the others. Sampling rates are capped at ``max_rate``, which may be
    infinite. Missing domains and missed targets are logged as warnings.

    Null or empty text has no tokens and a uniform posterior. Long text is not truncated, and
    identical texts get equal rates but are sampled independently.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest text.
    Other columns are ignored, and empty input returns no rows.
    """
    if (
        not weights
        or min(weights.values()) < 0
        or max(weights.values()) == 0
        or max_rate <= 0
    ):
        raise ValueError(
            "weights cannot be negative or all zero, and max_rate must be positive"
        )
    model = fit_domains(examples, list(weights))
    if missing := [
        domain for domain in weights if weights[domain] and domain not in model.domains
    ]:
        log.warning(
            "no labelled text for %s; the other domains share that weight", missing
        )
    memberships = settle(model.memberships(docs))
    if total_tokens is None:
        total_tokens = memberships.agg(F.sum("n_tokens")).first()[0] or 0
    domain_weights = np.array([weights[domain] for domain in model.domains], float)
    targets = total_tokens * domain_weights / (domain_weights.sum() or 1)
    rates, expected = fit_rates(memberships, targets, max_rate)

    uniform_noise = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) / float(
        1 << 53
    )
    plan = rates.withColumns(
        {
            "posterior": map_from_arrays(lit(list(model.domains)), "posterior"),
            "copies": floor(col("rate") + uniform_noise).cast("int"),
        }
    )
    targets, expected = (
        dict(zip(model.domains, totals.tolist())) for totals in (targets, expected)
    )
    mixture = Mixture(plan, targets, expected)
    if mixture.missed:
        log.warning(
            "rates up to %s miss targets by these tokens: %s", max_rate, mixture.missed
        )
    return mixture


def fit_rates(
    memberships: DataFrame,
    targets: Sequence[float],
    max_rate: float,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> tuple[DataFrame, np.ndarray]:
    """Add a ``rate`` to rows with ``n_tokens`` and ``posterior``; also return the domain totals.

    Each domain's squared error is normalized by its size, and each document's gradient by its token
    count. Posteriors sum to one, so the curvature is at most one and a unit step always descends.
    Iteration stops when no total changes by more than ``tolerance`` times its domain's size.
    """
    targets = np.asarray(targets, float)
    available = _totals(memberships, lit(1.0), len(targets))
    sizes = np.maximum(np.maximum(available, targets / max_rate), 1)
    initial_rate = min(targets.sum() / max(available.sum(), 1), max_rate)
    rates = memberships.withColumn("rate", lit(float(initial_rate)))
    expected = initial_rate * available

    steps: list[list[float]] = []
    for _ in range(max_steps):
        if len(steps) == STEPS_PER_TABLE:
            rates = settle(rates.withColumn("rate", _rate_after(steps, max_rate)))
            steps = []
        steps.append(((targets - expected) / sizes).tolist())
        previous = expected
        expected = _totals(rates, _rate_after(steps, max_rate), len(targets))
        if (abs(expected - previous) <= tolerance * sizes).all():
            break
    return rates.withColumn("rate", _rate_after(steps, max_rate)), expected


def _rate_after(steps: list[list[float]], max_rate: float) -> Column:
    rate = col("rate")
    for step in steps:
        update = sum(
            col("posterior")[domain] * delta for domain, delta in enumerate(step)
        )
        rate = least(greatest(rate + update, lit(0.0)), lit(float(max_rate)))
    return rate


def _totals(memberships: DataFrame, rate: Column, n_domains: int) -> np.ndarray:
    weighted = memberships.select((rate * col("n_tokens")).alias("tokens"), "posterior")
    sums = [
        F.sum(col("tokens") * col("posterior")[domain]) for domain in range(n_domains)
    ]
    return np.nan_to_num(np.array(weighted.agg(*sums).first(), float))
