"""Tests for soft domain membership and fitting sampling rates to target weights."""

from collections import Counter

import numpy as np
import pytest

from orderlake.llm import queries
from orderlake.llm.mixing import fit_rates, plan_mixture
from tests.compare import collect_by_key, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_id_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.shop import frame

# Two synthetic languages used by these tests.
SYLLABLES = {"north": "ka ko ri tun sk ef", "south": "la mi bo ve ju ad"}
WEIGHTS = {"north": 1, "south": 3}


def make_examples(spark, domains=SYLLABLES):
    rows = [
        (generate_prose(n, 100, SYLLABLES[domain]), domain)
        for n in range(20)
        for domain in domains
    ]
    rows += [(None, "north"), ("no label", None), ("not asked for", "west")]
    return with_conflicting_columns(frame(spark, "text string, domain string", rows))


def make_domain_memberships(spark, n_tokens, posteriors):
    rows = zip(
        range(len(n_tokens)), map(int, n_tokens), np.array(posteriors, float).tolist()
    )
    return frame(
        spark, "doc_id long, n_tokens long, posterior array<double>", rows
    ).repartition(3)


def test_rates_meet_targets_with_overlapping_memberships(spark):
    rng = np.random.default_rng(0)
    n_tokens = rng.integers(0, 500, 300)
    posteriors = rng.dirichlet([1, 0.4, 0.3], 300)
    targets = n_tokens.sum() * np.array([0.25, 0.45, 0.3])
    rates_df, totals = fit_rates(
        make_domain_memberships(spark, n_tokens, posteriors), targets, max_rate=6
    )
    rates = np.array([rate for _, rate in values(rates_df, "doc_id", "rate")])
    assert rates.min() == 0 and rates.max() <= 6
    assert (rates * n_tokens) @ posteriors == pytest.approx(totals)
    assert totals == pytest.approx(targets, rel=0.01)


def test_rates_match_hand_computed_solution(spark):
    memberships_df = make_domain_memberships(spark, [100, 100], [[1, 0], [0.5, 0.5]])
    rates_df, _ = fit_rates(memberships_df, [150, 100], max_rate=4, tolerance=1e-6)
    assert collect_by_key(rates_df, "doc_id", "rate") == pytest.approx(
        {0: 0.5, 1: 2}, abs=1e-3
    )


def test_infeasible_target_shortfall_is_minimized_under_rate_cap(spark):
    memberships_df = make_domain_memberships(spark, [900, 100], [[1, 0], [0, 1]])
    rates_df, totals = fit_rates(memberships_df, [500, 500], max_rate=2)
    assert totals == pytest.approx([500, 200])
    assert collect_by_key(rates_df, "doc_id", "rate") == pytest.approx({0: 5 / 9, 1: 2})


def test_sample_matches_target_mixture_and_preserves_columns(spark):
    domains = ["north" if i % 3 else "south" for i in range(1500)]
    docs = make_documents(
        spark,
        [generate_prose(n, 30, SYLLABLES[domain]) for n, domain in enumerate(domains)],
    )
    mixture = plan_mixture(docs, make_examples(spark), WEIGHTS, total_tokens=40_000)
    assert mixture.expected == pytest.approx(
        {"north": 10_000, "south": 30_000}, rel=1e-3
    )

    sample = mixture.apply(docs)
    sampled_ids = values(sample, "doc_id")
    assert sample.columns == docs.columns
    counts = Counter(domains[doc_id] for (doc_id,) in sampled_ids)
    assert counts == pytest.approx({"north": 333, "south": 1000}, abs=50)
    repartitioned_mixture = plan_mixture(
        docs.repartition(7), make_examples(spark), WEIGHTS, total_tokens=40_000
    )
    assert values(repartitioned_mixture.apply(docs), "doc_id") == sampled_ids


def test_edge_case_mixed_and_very_long_texts_get_membership_and_rate(spark):
    north, south = (
        generate_prose(0, 200_000, syllables) for syllables in SYLLABLES.values()
    )
    docs = make_documents(
        spark, [north, north, f"{north[:1000]} {south}", *EDGE_CASE_TEXTS]
    )
    plan = plan_mixture(docs, make_examples(spark), WEIGHTS).plan
    actual = collect_by_key(plan, "doc_id", "n_tokens", "posterior['north']", "rate")
    assert len(actual) == docs.count() and all(
        0 <= rate <= 4 for *_, rate in actual.values()
    )
    assert actual[0] == actual[1] and actual[0][:2] == pytest.approx(
        (200_000, 1), abs=0.01
    )
    assert actual[2][1] < 0.01
    assert actual[3][:2] == actual[4][:2] == (0, 0.5)


def test_handles_domains_without_examples_edge_case_ids_and_empty_input(spark):
    docs = make_edge_case_id_documents(spark, "three short words")
    for domains, targets in (
        (["south"], {"south": 3}),
        ([], {"north": 0.75, "south": 2.25}),
    ):
        mixture = plan_mixture(docs, make_examples(spark, domains), WEIGHTS)
        assert mixture.targets == targets
        assert values(mixture.apply(docs), "doc_id", "text") == [
            (1, "three short words")
        ]
    empty_df = make_documents(spark, [])
    assert (
        values(
            plan_mixture(empty_df, make_examples(spark), WEIGHTS).apply(empty_df),
            "doc_id",
        )
        == []
    )


def test_target_is_met_when_uncapped_and_reported_missed_when_capped(spark, caplog):
    domains = ["south", *["north"] * 19]
    docs = make_documents(
        spark,
        [generate_prose(n, 50, SYLLABLES[domain]) for n, domain in enumerate(domains)],
    )
    uncapped = plan_mixture(docs, make_examples(spark), WEIGHTS, max_rate=np.inf)
    assert not uncapped.missed and not caplog.text
    assert collect_by_key(uncapped.plan, "doc_id", "rate")[0] == pytest.approx(
        15, rel=0.01
    )

    capped = plan_mixture(docs, make_examples(spark), WEIGHTS | {"east": 1})
    assert capped.missed == pytest.approx({"south": -550}, rel=0.01)
    assert (
        "no labelled text for ['east']" in caplog.text and "miss targets" in caplog.text
    )


def test_rare_languages_are_upsampled_to_target_weights(spark):
    # Simulate the four languages with synthetic syllables.
    syllables = {
        "en": "ka ko ri tu",
        "de": "la mi bo ve",
        "es": "zy xq wu pf",
        "fr": "gh ce dj os",
    }
    languages = ["en"] * 94 + ["de"] * 3 + ["es"] * 2 + ["fr"]
    rows = [
        (n, generate_prose(n, 100, syllables[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    docs = frame(spark, "doc_id long, text string, lang string", rows)
    mixture = queries.plan_languages(docs, docs.select("doc_id"))
    assert not mixture.missed
    shares = Counter()
    for doc_id, rate in values(mixture.plan, "doc_id", "rate"):
        shares[languages[doc_id]] += rate / len(languages)
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.005)


@pytest.mark.parametrize("weights", [{}, {"north": 0}, {"north": 2, "south": -1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        plan_mixture(make_documents(spark, []), make_examples(spark), weights)


def test_query_classifies_unlabelled_documents_and_meets_language_weights(
    spark, data_dir
):
    docs = queries.read_table(spark, data_dir, "documents")
    plan = queries.soft_mixture(spark, data_dir).join(docs, "doc_id")
    unlabelled = plan.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id", "left_anti"
    )
    assert values(unlabelled, "avg(int(posterior[lang] > 0.5))")[0][0] > 0.97

    [(total_tokens,)] = values(plan, "sum(n_tokens)")
    shares = (
        plan.selectExpr("lang", f"rate * n_tokens / {total_tokens} AS share")
        .groupBy("lang")
        .sum()
    )
    assert dict(shares.collect()) == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.01)
