"""Tests for domain posteriors on held-out texts and for fitting sampling rates to token targets."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import queries
from starsift.llm.domains import train_domain_classifier
from starsift.llm.mixing import MixtureConfig, fit_mixture
from starsift.llm.optimize import minimize
from starsift.operators.descent import NotConvergedError
from tests.llm.corpus import documents, make_edge_case_documents, generate_text

LABELS_SCHEMA = "doc_id bigint, domain string"

LANGUAGES = (["en"] * 7 + ["de"] * 2 + ["fr"]) * 40
MONOLINGUAL_DOCS = [
    (i, generate_text(i, 40 + i % 90, lang), lang) for i, lang in enumerate(LANGUAGES)
]
BILINGUAL_DOCS = [
    (500 + i, f"{generate_text(i, 40)} {generate_text(i, 40, 'de')}") for i in range(60)
]
ROWS = (
    MONOLINGUAL_DOCS
    + BILINGUAL_DOCS
    + [row for row in make_edge_case_documents() if len(row[1] or "") < 5000]
)


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(doc_id, lang) for doc_id, _, lang in MONOLINGUAL_DOCS[:200]]
    labels += [
        labels[0],
        (None, "en"),
        (9002, None),
        (9001, "en"),
        (9006, "en"),
        (77_777, "xx"),
    ]
    docs = documents(spark, MONOLINGUAL_DOCS + make_edge_case_documents())
    return train_domain_classifier(
        docs, documents(spark, labels, LABELS_SCHEMA), max_examples=150
    )


def count_tokens_by_domain(rows, column):
    totals = Counter()
    for row in rows:
        totals.update(
            {name: row[column] * row.n_tokens * p for name, p in row.posteriors.items()}
        )
    return dict(totals)


def bounded_least_squares(matrix, rhs, max_rate):
    """Solve exactly with an active-set method (Stark and Parker, 1995), without gradient steps."""
    rates = np.zeros(matrix.shape[1])
    free = np.zeros(matrix.shape[1], bool)
    while True:
        kkt_violation = (
            (rhs - matrix @ rates) @ matrix * np.where(rates > 0, -1, 1) * ~free
        )
        if kkt_violation.max() < 1e-13:
            return rates
        free[kkt_violation.argmax()] = True
        while free.any():
            step = np.linalg.lstsq(matrix[:, free], rhs - matrix @ rates)[0]
            step_limits = np.where(step > 0, max_rate - rates[free], rates[free]) / (
                np.abs(step) + 1e-300
            )
            rates[free] += min(1, step_limits.min()) * step
            if step_limits.min() >= 1:
                break
            blocking = np.flatnonzero(free)[step_limits.argmin()]
            rates[blocking], free[blocking] = (
                max_rate * (step[step_limits.argmin()] > 0),
                False,
            )


def compute_fit_errors(rows, config):
    """Return the residual norms of the fitted rates and of the optimal rates."""
    domains = sorted(rows[0].posteriors)
    tokens = np.array(
        [[row.n_tokens * row.posteriors[name] for row in rows] for name in domains]
    )
    weights = np.array([config.weights.get(name, 0) for name in domains])
    scale = np.sqrt(tokens.sum(1) * tokens.sum())
    targets = config.size * tokens.sum() * weights / weights.sum()
    matrix = tokens / scale[:, None]
    rhs = targets / scale
    solutions = [row.rate for row in rows], bounded_least_squares(
        matrix, rhs, config.max_rate
    )
    return [np.linalg.norm(matrix @ rates - rhs) for rates in solutions]


@pytest.mark.parametrize(
    ("recipe", "feasible"),
    [
        (MixtureConfig({"en": 3, "de": 4, "fr": 3}, tolerance=1e-6), True),
        (MixtureConfig({"en": 1, "de": 1, "fr": 8}, max_rate=2), False),
        (MixtureConfig({"de": 1}, size=0.6, max_rate=1), False),
    ],
)
def test_fit_error_matches_exact_solver(spark, classifier, recipe, feasible):
    mixture = fit_mixture(documents(spark, ROWS), classifier, recipe)
    fit_error, min_error = compute_fit_errors(mixture.rates().collect(), recipe)
    assert (min_error < 1e-9) == feasible and fit_error == pytest.approx(
        mixture.error, abs=1e-12
    )
    assert (
        mixture.least_error - 1e-9
        <= min_error
        <= fit_error + 1e-9
        <= min_error + recipe.tolerance
    )


def test_query_fit_error_matches_exact_solver(spark, typical_folder):
    rows = queries.mixture_rates(spark, typical_folder).collect()
    fit_error, min_error = compute_fit_errors(rows, queries.MIXTURE_CONFIG)
    assert (
        len(rows) == 1000
        and min_error <= fit_error <= min_error + queries.MIXTURE_CONFIG.tolerance
    )


def test_raises_when_fit_does_not_converge(spark, classifier):
    with pytest.raises(NotConvergedError):
        config = MixtureConfig({"en": 1, "de": 1}, tolerance=1e-12, max_steps=2)
        fit_mixture(documents(spark, ROWS), classifier, config)
    with pytest.raises(NotConvergedError):
        minimize(lambda weights: (np.nan, weights + np.nan), 3, 1.0)


def test_expected_tokens_meet_targets(spark, classifier):
    docs = documents(spark, ROWS)
    weights = {"en": 3, "de": 4, "fr": 3, "unknown": 5}
    mixture = fit_mixture(docs, classifier, MixtureConfig(weights))
    rows = mixture.rates().collect()
    predictions = {
        row.doc_id: max(row.posteriors, key=row.posteriors.get) for row in rows
    }
    assert all(
        predictions[doc_id] == lang for doc_id, _, lang in MONOLINGUAL_DOCS[200:]
    )
    assert any(0.1 < row.posteriors["de"] < 0.9 for row in rows if row.n_tokens == 80)

    total = sum(row.n_tokens for row in rows)
    targets = {"en": 0.3 * total, "de": 0.4 * total, "fr": 0.3 * total}
    assert len(rows) == len(ROWS) and mixture.targets == pytest.approx(targets)
    assert count_tokens_by_domain(rows, "rate") == pytest.approx(mixture.expected)
    assert mixture.expected == pytest.approx(targets, rel=0.005)
    assert count_tokens_by_domain(rows, "copies") == pytest.approx(targets, rel=0.15)
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)

    sampled_df = mixture.draw(docs)
    expected_copies = Counter()
    for row in rows:
        expected_copies[row.doc_id] += row.copies
    assert (
        sampled_df.dtypes == docs.dtypes
        and Counter(row.doc_id for row in sampled_df.collect()) == expected_copies
    )


def test_fully_samples_scarce_domain_and_excludes_zero_weight_domain(spark, classifier):
    config = MixtureConfig({"en": 1, "fr": 1}, size=0.5, max_rate=1)
    mixture = fit_mixture(
        documents(spark, MONOLINGUAL_DOCS + make_edge_case_documents()),
        classifier,
        config,
    )
    rates = {row.doc_id: row.rate for row in mixture.rates().collect()}
    assert all(
        rates[doc_id] == 1 for doc_id, _, lang in MONOLINGUAL_DOCS if lang == "fr"
    )
    assert (
        sum(rates[doc_id] for doc_id, _, lang in MONOLINGUAL_DOCS if lang == "de") < 1
    )
    assert mixture.expected["fr"] < 0.5 * mixture.targets["fr"]
    assert mixture.expected["en"] == pytest.approx(mixture.targets["en"], rel=0.05)


def test_classifies_large_vocabulary_domain_in_each_language(spark):
    def make_text(doc_id, lang, toxic):
        # Synthetic placeholders for insults, 30 per language.
        insults = [
            f"rude{lang}{n}" for n in random.Random(doc_id).sample(range(30), 6 * toxic)
        ]
        return " ".join([generate_text(doc_id, 40 + doc_id % 90, lang), *insults])

    languages = (["en"] * 4 + ["de"] * 3 + ["fr"] * 3 + ["es"]) * 180
    cases = [(doc_id, lang, doc_id % 5 == 0) for doc_id, lang in enumerate(languages)]
    train, held_out = cases[:1320], cases[1320:]
    labels = [(doc_id, "toxic" if toxic else lang) for doc_id, lang, toxic in train]
    docs = documents(spark, [(case[0], make_text(*case)) for case in train])
    classifier = train_domain_classifier(docs, documents(spark, labels, LABELS_SCHEMA))
    for lang, toxic in sorted({case[1:] for case in held_out}):
        texts = pa.array(
            [make_text(*case) for case in held_out if case[1:] == (lang, toxic)]
        )
        label_index = classifier.domains.index("toxic" if toxic else lang)
        assert (classifier.predict(texts)[1][:, label_index] > 0.5).mean() >= 0.9, (
            lang,
            toxic,
        )


def test_handles_empty_documents_or_labels(spark, classifier):
    config = MixtureConfig({"en": 1})
    docs = documents(spark, MONOLINGUAL_DOCS[:3])
    assert fit_mixture(documents(spark, []), classifier, config).rates().collect() == []
    untrained = train_domain_classifier(docs, documents(spark, [], LABELS_SCHEMA))
    assert [
        row.copies for row in fit_mixture(docs, untrained, config).rates().collect()
    ] == [1] * 3
