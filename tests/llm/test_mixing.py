"""Tests for soft-membership domain mixing: posteriors and token totals at fitted sampling rates."""

import numpy as np
import pytest

from holdfast.llm import queries
from holdfast.llm.mixing import OTHER_DOMAIN, DomainClassifier, fit_mixture
from holdfast.sources.small import create_small_table
from tests.llm.texts import (
    EDGE_CASE_IDS,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    plain_words,
    random_text,
    runs_python,
)
from tests.support import collect_as_dict, physical_plan

DOMAIN_SYLLABLES = {
    "code": ["xq", "zz", "vk"],
    "news": ["la", "mo", "ri"],
    "spam": ["bu", "fe", "wo"],
}


def text(seed, **n_words):
    return " ".join(
        random_text(seed, count, DOMAIN_SYLLABLES[domain])
        for domain, count in n_words.items()
    )


def labelled(spark, rows):
    return create_small_table(spark, rows, "text string, domain string")


def expected_domain_tokens(rates):
    rates_pdf = rates.toPandas()
    return (rates_pdf.rate * rates_pdf.n_tokens).to_numpy() @ np.stack(
        rates_pdf.posterior
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(text(1, **{domain: 3_000}), domain) for domain in DOMAIN_SYLLABLES]
    rows += [(None, "code"), ("", "news"), (text(2, code=9_000), None)]
    return DomainClassifier.fit(labelled(spark, rows), ["code", "news", "absent"])


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(100 + seed, text(seed, news=60)) for seed in range(300)]
    rows += [(500 + seed, text(seed, code=90)) for seed in range(40)]
    rows += [
        (600 + seed, text(seed, code=150 + seed, news=160 - seed)) for seed in range(11)
    ]
    rows += [(700 + seed, text(seed, spam=50)) for seed in range(20)]
    return documents(spark, rows)


def test_sampling_rates_meet_targets_with_soft_membership(classifier, docs):
    mixture = fit_mixture(docs, classifier, {"code": 3, "news": 2, "absent": 5})
    assert classifier.domains == (OTHER_DOMAIN, "code", "news")
    n_tokens = 300 * 60 + 40 * 90 + 11 * 310 + 20 * 50
    assert expected_domain_tokens(mixture.rates) == pytest.approx(
        [0, 0.6 * n_tokens, 0.4 * n_tokens], abs=3
    )
    rows = collect_by_id(mixture.rates)
    assert any(0.2 < rows[600 + seed]["posterior"][1] < 0.8 for seed in range(11))
    assert (
        rows[700]["rate"]
        < 1e-6
        < rows[100]["rate"]
        < rows[605]["rate"]
        < rows[500]["rate"]
    )
    assert all(abs(row["copies"] - row["rate"]) < 1 for row in rows.values())

    sampled = mixture.sample(docs)
    assert sampled.columns == docs.columns
    expected_copies = {
        doc_id: row["copies"] for doc_id, row in rows.items() if row["copies"]
    }
    assert (
        collect_as_dict(sampled.groupBy("doc_id").count(), "doc_id", "count")
        == expected_copies
    )


def test_unreachable_target_uses_max_rate(classifier, docs):
    mixture = fit_mixture(
        docs, classifier, {"code": 9, "news": 1}, 1.0, total_tokens=50_000
    )
    assert collect_as_dict(mixture.rates, "doc_id", "rate")[500] == 1.0
    assert mixture.expected["code"] < mixture.targets["code"] == 45_000
    assert mixture.expected["news"] == pytest.approx(5_000, rel=1e-3)


def test_counts_edge_case_rows_once_without_python_udfs(spark, classifier):
    memberships = classifier.memberships(documents(spark, EDGE_CASE_ROWS))
    assert not runs_python(physical_plan(memberships))
    rows = collect_by_id(memberships)
    expected = {
        doc_id: len(plain_words(text)) for doc_id, text in EDGE_CASE_ROWS if doc_id
    }
    assert {doc_id: row["n_tokens"] for doc_id, row in rows.items()} == expected
    assert rows[1]["posterior"] == pytest.approx([1 / 3] * 3)


def test_no_labels_keeps_each_document_once_and_empty_input_returns_no_rows(
    spark, classifier
):
    untrained_classifier = DomainClassifier.fit(labelled(spark, []), ["code"])
    rates = fit_mixture(
        documents(spark, EDGE_CASE_ROWS), untrained_classifier, {"code": 1}
    ).rates
    assert collect_as_dict(rates, "doc_id", "copies") == dict.fromkeys(EDGE_CASE_IDS, 1)
    assert (
        fit_mixture(documents(spark, []), classifier, {"code": 1}).rates.collect() == []
    )


def test_query_classifies_unlabelled_documents_and_meets_language_weights(
    spark, medium_folder
):
    rates = queries.mixture_rates(spark, medium_folder)
    totals = expected_domain_tokens(rates)
    weights = [weight for _, weight in sorted(queries.LANGUAGE_WEIGHTS.items())]
    assert totals / totals.sum() == pytest.approx(weights, abs=1e-3)
    docs, labels = (
        queries.read(spark, medium_folder, name) for name in ("documents", "labels")
    )
    unlabelled = rates.join(docs, "doc_id").join(labels, "doc_id", "left_anti")
    assert unlabelled.selectExpr("avg(int(domain = lang))").first()[0] > 0.98
