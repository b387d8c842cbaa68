"""A supervised classifier that predicts per-domain probabilities for each document."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    bool_or,
    broadcast,
    col,
    explode,
    get,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from starsift.llm import words as W
from starsift.llm.optimize import minimize
from starsift.llm.workers import Batches, map_batches
from starsift.sources.scratch import materialize, scratch_scope

MAX_DOMAINS = 256

# Maximum p-value for a word to count as significantly associated with a domain.
MAX_CHANCE = 0.001

# A significant word is a domain marker if the domain has at least this share of its occurrences.
MIN_MARKER_PERCENT = 80


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on binary bag-of-words features and per-domain marker counts.

    Attributes:
        vocabulary: Sorted word hashes.
        marks: For each word, the index of the domain it is a marker for, or -1 if none.
        weights: One column per domain. There is one row per word, then one per domain marker
            count, and a final row of intercepts.
    """

    domains: Sequence[str]
    vocabulary: np.ndarray
    marks: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word count and a row of posterior probabilities for each text."""
        words, hashes = _hash_words(texts)
        doc_idx, vocab_idx = _lookup_known_words(words.owners, hashes, self.vocabulary)
        features = _Features.of(
            doc_idx, vocab_idx, self.marks[vocab_idx], len(texts), len(self.domains)
        )
        return words.counts, np.exp(_log_softmax(features.scores(self.weights)))


class _Features(NamedTuple):
    """Per-text feature matrix: sparse word features, plus dense marker counts and a bias term."""

    owners: np.ndarray
    places: np.ndarray
    scales: np.ndarray
    dense: np.ndarray

    @classmethod
    def of(
        cls,
        doc_idx: np.ndarray,
        vocab_idx: np.ndarray,
        marker_domains: np.ndarray,
        n_texts: int,
        n_domains: int,
    ) -> _Features:
        flat_idx = (doc_idx * n_domains + marker_domains)[marker_domains >= 0]
        n_markers = np.bincount(flat_idx, minlength=n_texts * n_domains).reshape(
            n_texts, n_domains
        )
        # L2-normalize so that a long text's many ordinary words do not outweigh its few markers.
        scales = np.bincount(doc_idx, minlength=n_texts).clip(1)[:, None] ** -0.5
        return cls(
            doc_idx, vocab_idx, scales, np.c_[np.log1p(n_markers), np.ones(n_texts)]
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        word_scores = np.zeros((len(self.dense), weights.shape[1]))
        for domain, column in enumerate(weights.T):
            word_scores[:, domain] = np.bincount(
                self.owners, column[self.places], len(word_scores)
            )
        return self.scales * word_scores + self.dense @ weights[-self.dense.shape[1] :]

    def gradient(self, errors: np.ndarray, n_words: int) -> np.ndarray:
        word_grad = np.zeros((n_words, errors.shape[1]))
        for domain, column in enumerate((self.scales * errors).T):
            word_grad[:, domain] = np.bincount(
                self.places, column[self.owners], n_words
            )
        return np.vstack([word_grad, self.dense.T @ errors])


def train_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 4000, penalty: float = 0.1
) -> DomainClassifier:
    """Train a classifier on the rows of ``docs`` listed in ``labels`` (``doc_id``, ``domain``).

    Training samples the ``max_examples`` labels with the smallest id hashes, which bounds the data
    that is broadcast or collected. The vocabulary contains every word significantly associated with
    a domain and has no size limit. Markers are also pooled into a count per domain, so that rare
    ones, such as those from a domain's least common language, share a weight with frequent ones.
    Words are runs of letters and digits, with ``A-Z`` lower-cased.

    Labels containing a null are dropped and the rest are deduplicated. If several texts share an
    id, the first in byte order is used. With no examples, the classifier has no domains.
    """
    sample = labels.select("doc_id", col("domain").cast("string")).dropna().distinct()
    sample = sample.orderBy(xxhash64("doc_id"), "domain").limit(max_examples)
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    examples = examples.groupBy("doc_id", "domain").agg(F.min("text").alias("text"))
    with scratch_scope(docs.sparkSession):
        hashed = map_batches(
            examples, _hash_examples, "domain string, words array<bigint>"
        )
        hashed = materialize(hashed.withColumn("words", array_distinct("words")))
        domain_counts = dict(sorted(hashed.groupBy("domain").count().collect()))
        if len(domain_counts) > MAX_DOMAINS:
            raise ValueError(
                f"the labels name {len(domain_counts)} domains; the limit is {MAX_DOMAINS}"
            )
        if not domain_counts:
            return DomainClassifier([], *np.zeros((2, 0), np.int64), np.zeros((1, 0)))
        vocabulary, marker_domains, is_robust = _select_informative_words(
            hashed, domain_counts
        )
        indexed = map_batches(
            hashed,
            partial(_index_examples, vocabulary),
            "domain string, places array<int>",
        )
        rows = sorted(indexed.collect())

    domains = list(domain_counts)
    label_idx = np.array([domains.index(row.domain) for row in rows])
    doc_idx = np.repeat(np.arange(len(rows)), [len(row.places) for row in rows])
    vocab_idx = np.concatenate([np.array(row.places, np.int64) for row in rows])
    # Avoid label leakage: mask markers that qualify only because of the example they appear in.
    is_leaky = (marker_domains[vocab_idx] == label_idx[doc_idx]) & ~is_robust[vocab_idx]
    masked_markers = np.where(is_leaky, -1, marker_domains[vocab_idx])
    features = _Features.of(doc_idx, vocab_idx, masked_markers, len(rows), len(domains))
    one_hot = np.eye(len(domains))[label_idx]
    shape = len(vocabulary) + len(domains) + 1, len(domains)

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = _log_softmax(features.scores(weights.reshape(shape)))
        gradient = features.gradient(np.exp(log_probs) - one_hot, len(vocabulary))
        return -(log_probs * one_hot).sum(), gradient.ravel()

    weights = minimize(loss, np.prod(shape), penalty).reshape(shape)
    return DomainClassifier(domains, vocabulary, marker_domains, weights)


def _select_informative_words(
    examples: DataFrame, domain_counts: dict[str, int]
) -> list[np.ndarray]:
    """Select the words that are significantly associated with a domain.

    Returns:
        The sorted word hashes, the domain each word is a marker for (or -1), and whether it would
        still be a marker with one fewer in-domain occurrence.
    """
    domain_idx = array_position(lit(list(domain_counts)), col("domain")).cast("int") - 1
    prior = get(lit(list(domain_counts.values())), domain_idx) / sum(
        domain_counts.values()
    )

    def is_significant(in_count: Column, out_count: Column) -> Column:
        # Use the Chernoff bound on the binomial tail, which is valid even for very rare words.
        total = in_count + out_count
        in_term, out_term = (
            when(count > 0, count * log(try_divide(count, total * rate))).otherwise(0.0)
            for count, rate in ((in_count, prior), (out_count, 1 - prior))
        )
        return (in_count > total * prior) & (
            in_term + out_term >= -math.log(MAX_CHANCE)
        )

    def is_marker(in_count: Column, out_count: Column) -> Column:
        return is_significant(in_count, out_count) & (
            100 * in_count >= MIN_MARKER_PERCENT * (in_count + out_count)
        )

    grouped = examples.select("domain", explode("words").alias("word")).groupBy(
        "word", "domain"
    )
    in_count = col("count")
    out_count = col("outside")
    word_total = F.sum(in_count).over(Window.partitionBy("word"))
    significant = (
        grouped.count()
        .withColumn("outside", word_total - in_count)
        .filter(is_significant(in_count, out_count))
    )
    words = significant.groupBy("word").agg(
        F.max(when(is_marker(in_count, out_count), domain_idx).otherwise(-1)).alias(
            "marks"
        ),
        bool_or(is_marker(in_count - 1, out_count)).alias("firm"),
    )
    return [column.to_numpy() for column in words.toArrow().sort_by("word").columns]


def _hash_examples(batches: Batches) -> Iterator[Sequence]:
    for chunk in W.chunks(batches):
        words, hashes = _hash_words(chunk["text"])
        yield chunk["domain"], pa.ListArray.from_arrays(words.bounds, hashes)


def _index_examples(vocabulary: np.ndarray, batches: Batches) -> Iterator[Sequence]:
    for batch in batches:
        doc_idx = np.repeat(
            np.arange(len(batch)), batch["words"].value_lengths().to_numpy()
        )
        doc_idx, vocab_idx = _lookup_known_words(
            doc_idx, batch["words"].flatten().to_numpy(), vocabulary
        )
        offsets = np.searchsorted(doc_idx, np.arange(len(batch) + 1))
        yield batch["domain"], pa.ListArray.from_arrays(
            offsets, vocab_idx.astype(np.int32)
        )


def _hash_words(texts: pa.Array) -> tuple[W.Words, np.ndarray]:
    words = W.Words(texts, W.NOT_ALPHANUMERIC)
    return words, words.hashes(fold_case=True).view(np.int64)


def _lookup_known_words(
    doc_idx: np.ndarray, hashes: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (document index, vocabulary index) pairs, skipping unknown words."""
    vocab_idx = (
        pc.index_in(pa.array(hashes), pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    pairs = np.sort((doc_idx.astype(np.int64) << 32 | vocab_idx)[vocab_idx >= 0])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    return scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)
