"""Tests for the quality rules against a brute-force implementation and labelled data."""

import math
import random
import re
from collections import Counter
from itertools import product

import pytest
import regex

from starsift.llm import quality, queries
from starsift.llm.quality import (
    CHARACTER_CLASSES,
    filter_quality,
    fit_references,
    evaluate_quality,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    NO_BROADCAST_SETTINGS,
    documents,
    make_edge_case_documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows, plan_of, write_parquet_file

CLEAN_DOCS = [
    (i, generate_text(i, 55 + 9 * i, lang), lang)
    for i, lang in enumerate(["en", "de"] * 20)
]
# Synthetic, deliberately corrupted texts.
LOW_QUALITY_DOCS = [
    (100, generate_text(100, 200).upper(), "en"),
    (101, generate_text(101, 200).replace(" ", "$$$ "), "en"),
    (
        102,
        " | ".join(word for word in generate_text(102, 300).split() if len(word) > 5),
        "en",
    ),
    (103, " ".join(str(7919 * i) for i in range(150)), None),
]
MISLABELLED_DOCS = [
    (200, generate_text(200, 400, "de"), "en"),
    (201, generate_text(201, 400), "xx"),
]
REPETITIVE_DOCS = [
    (300, "a b c\n\n \na b c\na b c \n\r\nd a b c e\n \na b c", "en"),
    (301, "a a a a", "en"),
    (302, "a a a", "en"),
    (
        303,
        f"{generate_text(1, 25)} {generate_text(1, 25)} {generate_text(303, 50)}",
        "en",
    ),
    (
        304,
        f"{generate_text(1, 25)} {generate_text(1, 25)} {generate_text(303, 49)}",
        "en",
    ),
]
ROWS = (
    CLEAN_DOCS
    + LOW_QUALITY_DOCS
    + MISLABELLED_DOCS
    + REPETITIVE_DOCS
    + make_edge_case_documents()
)


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(documents(spark, CLEAN_DOCS + [(99, None, None)]))


@pytest.fixture(scope="module")
def judged(spark, references):
    return evaluate_quality(documents(spark, ROWS), references).collect()


def compute_base_metrics(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 50 or 100 * n_repeated > 50 * len(words),
    )


def generate_noise(seed, n_words):
    """Generate synthetic text made of random symbols and digits."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("#$%&@^~0123456789", k=5)) for _ in range(n_words)
    )


def jensen_shannon_distance(counts, probs):
    pairs = [
        (count / sum(counts), prob) for count, prob in zip(counts, probs, strict=True)
    ]
    return math.sqrt(
        sum(x * math.log2(2 * x / sum(pair)) for pair in pairs for x in pair if x) / 2
    )


def test_base_metrics_match_brute_force(judged):
    assert_same_rows(
        [row[:7] for row in judged], [compute_base_metrics(*row[:2]) for row in ROWS]
    )
    assert not any(row.kept for row in judged if row.base_failed)


def test_references_aggregate_all_documents_per_language(references):
    english = next(ref for ref in references if ref.lang == "en")
    word_counts = Counter(
        word for _, text, lang in CLEAN_DOCS if lang == "en" for word in text.split()
    )
    expected = sorted(
        filter(str.isalpha, word_counts), key=lambda word: (-word_counts[word], word)
    )[:24]
    assert len(references) == 2 and english.words == expected
    assert english.word_shares[0] == pytest.approx(
        word_counts["the"] / word_counts.total()
    )


def test_references_count_every_character_once(spark):
    rows = [
        (1, " Ab\t\t1. ", "en"),
        (2, "é# Ab!", "en"),
        (3, None, "en"),
        (4, "", "en"),
    ]
    (reference,) = fit_references(documents(spark, rows), min_words=1)
    assert reference.class_shares == pytest.approx(
        [count / 14 for count in (1, 2, 1, 1, 1, 3, 5)]
    )
    assert reference.words == ["Ab"] and reference.word_shares == [0.25, 0.75]


def test_distances_match_brute_force(judged, references):
    texts = {doc_id: text for doc_id, text, _ in CLEAN_DOCS + LOW_QUALITY_DOCS}
    for row in (row for row in judged if row.doc_id in texts):
        text = texts[row.doc_id]
        reference = next(ref for ref in references if ref.lang == row.reference_lang)
        class_counts = [
            len(regex.findall(c, text)) for c in (*CHARACTER_CLASSES, r"\p{Ll}", " ")
        ]
        class_counts.insert(-2, len(text) - sum(class_counts))
        word_counts = [text.split().count(word) for word in reference.words]
        word_counts.append(row.n_words - sum(word_counts))
        assert row.char_distance == pytest.approx(
            jensen_shannon_distance(class_counts, reference.class_shares)
        )
        assert row.word_distance == pytest.approx(
            jensen_shannon_distance(word_counts, reference.word_shares)
        )


def test_rejects_divergent_text_and_keeps_prose_in_known_languages(judged):
    by_id = {row.doc_id: row for row in judged}
    assert all(by_id[doc_id].kept for doc_id, *_ in CLEAN_DOCS + MISLABELLED_DOCS)
    assert all(
        by_id[doc_id].divergent and not by_id[doc_id].kept
        for doc_id, *_ in LOW_QUALITY_DOCS
    )
    assert [by_id[doc_id].reference_lang for doc_id, *_ in MISLABELLED_DOCS] == [
        "de",
        "en",
    ]
    assert not by_id[9005].divergent, "too short to be judged by its histograms"


@pytest.mark.parametrize("trusted_words", [0, 60, 900])
def test_low_resource_language_is_not_filtered_by_foreign_vocabulary(
    spark, trusted_words
):
    # The second text is synthetic and deliberately corrupted.
    spanish_rows = [
        (400, generate_text(400, 600, "es"), "es"),
        (401, generate_text(401, 300, "es").upper(), "es"),
    ]
    trusted_df = documents(
        spark, [*CLEAN_DOCS, (402, generate_text(402, trusted_words, "es"), "es")]
    )
    result_df = evaluate_quality(
        documents(spark, spanish_rows), fit_references(trusted_df)
    )
    assert_same_rows(result_df.select("doc_id", "kept"), [(400, True), (401, False)])


@pytest.mark.parametrize("most_inlined", [quality.MOST_INLINED, 0])
def test_rejects_noise_regardless_of_volume_or_language_tag(
    spark, configure, monkeypatch, tmp_path, most_inlined
):
    monkeypatch.setattr(quality, "MOST_INLINED", most_inlined)
    configure({} if most_inlined else NO_BROADCAST_SETTINGS)
    noise_specs = [
        (size, lang)
        for size in (1999, 2000, 200_000)
        for lang in (None, f"x{size}", "en")
    ]
    noise_rows = [
        (generate_noise(i, size), lang)
        for i, (size, lang) in enumerate([(150, "en")] * 20 + noise_specs)
    ]
    clean_rows = [
        *CLEAN_DOCS,
        *MISLABELLED_DOCS,
        (400, generate_text(400, 600, "es"), "es"),
    ]
    rows = [*clean_rows, *((1000 + i, *row) for i, row in enumerate(noise_rows))]
    write_parquet_file(tmp_path / "documents.parquet", rows, DOCUMENTS_SCHEMA)
    labels = [*((doc_id, 1) for doc_id, *_ in CLEAN_DOCS[10:]), (1000, 0), (1001, None)]
    write_parquet_file(
        tmp_path / "labels.parquet", labels, "doc_id bigint, quality int"
    )
    result_df = queries.quality(spark, str(tmp_path)).select(
        "doc_id", "base_failed", "kept"
    )
    assert_same_rows(result_df, [(row[0], False, row[0] < 1000) for row in rows])


def test_references_are_robust_to_one_noisy_trusted_document(spark):
    outliers = [(500, generate_noise(500, 50_000), lang) for lang in ("en", "xx", None)]
    references = fit_references(documents(spark, CLEAN_DOCS * 5 + outliers))
    noise_rows = [
        (600 + i, generate_noise(i, 150), lang)
        for i, lang in enumerate(["en", "de", "yy", None])
    ]
    result_df = evaluate_quality(
        documents(spark, CLEAN_DOCS + noise_rows), references
    ).select("doc_id", "kept")
    assert_same_rows(
        result_df, [(row[0], row in CLEAN_DOCS) for row in CLEAN_DOCS + noise_rows]
    )


def test_fits_separate_references_for_hundreds_of_languages(spark):
    langs = ["".join(pair) for pair in product("abcdefghijklmno", repeat=2)]
    rows = [
        (i, generate_text(i, 200).replace(" ", f"{lang} "), lang)
        for i, lang in enumerate(langs)
    ]
    docs = documents(spark, rows)
    result_df = evaluate_quality(docs, fit_references(docs, min_words=200))
    expected = [(doc_id, lang, True) for doc_id, _, lang in rows]
    assert_same_rows(result_df.select("doc_id", "reference_lang", "kept"), expected)


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_SETTINGS])
def test_joined_and_inlined_references_give_same_results(
    spark, configure, monkeypatch, settings
):
    french_rows = [
        (400 + i, generate_text(i, 1200, "fr"), lang)
        for i, lang in enumerate(["fr", "fr", None])
    ]
    trusted_df = documents(spark, CLEAN_DOCS + french_rows)
    docs = documents(spark, ROWS + french_rows)
    expected = evaluate_quality(docs, fit_references(trusted_df)).collect()
    configure(settings)
    monkeypatch.setattr(quality, "MOST_INLINED", 0)
    references_df = fit_references(trusted_df)
    assert references_df.count() == 3
    joined_df = evaluate_quality(docs, references_df)
    assert_same_rows(joined_df, expected)
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan_of(joined_df))
    filtered_df = filter_quality(docs, references_df)
    assert filtered_df.dtypes == docs.dtypes and filtered_df.count() == sum(
        row.kept for row in expected
    )


def test_filter_returns_passing_rows_unchanged(spark, references, judged):
    docs = documents(spark, ROWS)
    filtered_df = filter_quality(docs, references)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "kept"),
        [(r.doc_id, "kept") for r in judged if r.kept],
    )


def test_applies_only_base_rules_without_references(spark):
    empty_df = documents(spark, [])
    assert (
        fit_references(empty_df) == []
        and evaluate_quality(empty_df, []).collect() == []
    )
    rows = evaluate_quality(
        documents(spark, LOW_QUALITY_DOCS + REPETITIVE_DOCS), []
    ).collect()
    assert all(
        row.kept != row.base_failed and row.char_distance is None for row in rows
    )


def test_query_results_agree_with_labels(spark, typical_folder):
    result_df = queries.quality(spark, typical_folder)
    assert not re.search("Python|Arrow|Pandas|Join", plan_of(result_df))
    labelled_df = result_df.join(
        spark.read.parquet(f"{typical_folder}/labels.parquet"), "doc_id"
    )
    outcomes_df = labelled_df.where("n_words >= 50").selectExpr(
        "quality", "int(kept) AS kept"
    )
    pass_rates = dict(outcomes_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1
