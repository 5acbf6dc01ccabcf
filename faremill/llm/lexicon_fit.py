"""Learns the terms and weights of a toxicity lexicon from labelled documents."""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faremill.llm.batches import sizes_to_offsets, iter_text_chunks
from faremill.llm.text import shingle_hashes, text_bytes, text_or_empty
from faremill.llm.toxicity import (
    COMMON_INSULTS,
    Lexicon,
    PhraseMatcher,
    folded_words,
    length_factor,
)
from faremill.shipping import ship_package
from faremill.sources.files import staged

MAX_EXAMPLES = 50_000
MAX_TERMS = 2_000
LENGTH_POWERS = (0.1, 0.25, 0.5, 1.0)
# Minimum log-likelihood ratio for a word's association with toxic documents to be significant.
MIN_EVIDENCE = 6.0
COPY_SHINGLE_WORDS = 5
L2_PENALTY = 0.1
NUM_ITERATIONS = 40


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    base_lexicon: Lexicon = COMMON_INSULTS,
) -> Lexicon:
    """Learn a lexicon from the documents that have a row in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_examples`` labels are sampled by a hash of the id, and exact and near duplicates are approximately
    deduplicated. The terms are those of ``base_lexicon`` plus the ``max_terms`` words most strongly associated with
    toxic documents. A logistic regression on their matches then fits the weights, bias and length normalization.
    Base terms that appear in no example keep their weights, so languages without labels are still covered.

    Null labels and labels without a document are ignored, and a document with conflicting labels is toxic. Returns
    ``base_lexicon`` if either class has no examples or no word is significant.
    """
    ship_package(docs.sparkSession)
    exceptions = base_lexicon.exceptions
    with staged(_select_training_examples(docs, labels, max_examples)) as examples:
        toxic_rate = examples.agg(F.avg("toxic")).first()[0]
        terms = (
            _select_candidate_terms(examples, toxic_rate, max_terms)
            if toxic_rate not in (None, 0, 1)
            else {}
        )
        if not terms:
            return base_lexicon
        terms = {
            " ".join(folded_words(term)): weight
            for term, weight in base_lexicon.weights.items()
        } | terms
        match_terms = partial(_match_examples, terms=list(terms), exceptions=exceptions)
        matched = examples.mapInArrow(
            match_terms,
            "doc_id long, toxic int, words int, terms array<int>, counts array<int>",
        )
        table = matched.toArrow().sort_by("doc_id")
    priors = np.array(list(terms.values()))
    _, power, bias, weights = min(
        (_fit_logistic_regression(table, priors, power) for power in LENGTH_POWERS),
        key=lambda fit: fit[0],
    )
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights) if weight > 0},
        bias,
        power,
        exceptions,
    )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    @F.arrow_udf("long")
    def min_hash(texts: pa.Array) -> pa.Array:
        hashes = (
            shingle_hashes(text.as_py(), COPY_SHINGLE_WORDS).view(np.int64)
            for text in texts
        )
        return pa.array(
            [doc_hashes.min(initial=2**63 - 1) for doc_hashes in hashes], pa.int64()
        )

    valid_labels = (
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sample = F.broadcast(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        sample, "doc_id"
    )
    hashed = labelled.withColumn("family", min_hash(text_bytes()))
    row_num = F.row_number().over(
        Window.partitionBy("family", "toxic").orderBy("doc_id")
    )
    return (
        hashed.withColumn("copy", row_num)
        .where("copy = 1")
        .select(F.col("doc_id").cast("long"), "toxic", "text")
    )


def _select_candidate_terms(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> dict[str, float]:
    """Return the candidate terms, each with a conservative estimate of its log odds ratio."""
    toxic, clean = F.col("toxic"), F.col("clean")

    def llr_term(count: Column, base_rate: float) -> Column:
        return F.coalesce(
            count * F.log(count / (toxic + clean) / base_rate), F.lit(0.0)
        )

    log_odds_ratio = F.log(
        (toxic + 0.5) / (clean + 0.5) * (1 - toxic_rate) / toxic_rate
    )
    ranked = (
        examples.mapInArrow(_count_words, "word string, toxic long, clean long")
        .groupBy("word")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .withColumn(
            "evidence", llr_term(toxic, toxic_rate) + llr_term(clean, 1 - toxic_rate)
        )
        .where(
            (toxic > clean) & (log_odds_ratio > 0) & (F.col("evidence") >= MIN_EVIDENCE)
        )
        .orderBy(F.desc("evidence"), "word")
    )
    standard_error = F.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    return dict(
        ranked.limit(max_terms)
        .select("word", log_odds_ratio - standard_error)
        .collect()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        counts_by_label = Counter(), Counter()
        for toxic, text in zip(chunk["toxic"].to_pylist(), chunk["text"].to_pylist()):
            counts_by_label[toxic].update(set(folded_words(text)))
        for toxic, doc_freqs in enumerate(counts_by_label):
            counts = np.fromiter(doc_freqs.values(), np.int64)
            columns = {
                "word": pa.array(list(doc_freqs), pa.string()),
                "toxic": counts * toxic,
            }
            yield pa.record_batch(columns | {"clean": counts * (1 - toxic)})


def _match_examples(
    batches: Iterator[pa.RecordBatch], terms: list[str], exceptions: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    matcher = PhraseMatcher(terms, exceptions)
    int_list_type = pa.list_(pa.int32())
    for chunk in iter_text_chunks(batches):
        texts = map(folded_words, chunk["text"].to_pylist())
        lengths, matches = zip(
            *((len(words), matcher.matches(words)) for words in texts)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "toxic": chunk["toxic"],
                "words": pa.array(lengths, pa.int32()),
                "terms": pa.array(
                    [list(term_counts) for term_counts in matches], int_list_type
                ),
                "counts": pa.array(
                    [list(term_counts.values()) for term_counts in matches],
                    int_list_type,
                ),
            }
        )


def _fit_logistic_regression(
    examples: pa.Table, priors: np.ndarray, power: float
) -> tuple[float, float, float, list[float]]:
    """Fit non-negative weights, L2-regularized towards their priors, using coordinate-wise Newton steps.

    Returns the loss, the power, the bias and the weights.
    """
    labels = examples["toxic"].to_numpy()
    terms = pc.list_flatten(examples["terms"]).to_numpy()
    rows = pc.list_parent_indices(examples["terms"]).to_numpy()
    values = (
        pc.list_flatten(examples["counts"]).to_numpy()
        * length_factor(examples["words"].to_numpy(), power)[rows]
    )
    by_term = np.split(
        np.argsort(terms, kind="stable"),
        sizes_to_offsets(np.bincount(terms, minlength=len(priors)))[1:-1],
    )

    # Model the bias as the weight of a constant first feature.
    features = [
        (np.arange(len(labels)), np.ones(len(labels))),
        *((rows[idx], values[idx]) for idx in by_term),
    ]
    prior_means = np.concatenate(
        [[np.log(labels.mean() / (1 - labels.mean()))], priors]
    )
    weights = np.zeros(len(features))
    log_odds = np.zeros(len(labels))
    for _ in range(NUM_ITERATIONS):
        for feature, (row_indices, value) in enumerate(features):
            probs = (1 + np.tanh(log_odds[row_indices] / 2)) / 2
            gradient = value @ (labels[row_indices] - probs) - L2_PENALTY * (
                weights[feature] - prior_means[feature]
            )
            step = min(
                max(gradient / (value**2 @ (probs * (1 - probs)) + L2_PENALTY), -1), 1
            )
            step = max(step, -weights[feature]) if feature else step
            weights[feature] += step
            log_odds[row_indices] += step * value
    loss = (
        np.logaddexp(0, log_odds).sum()
        - labels @ log_odds
        + L2_PENALTY / 2 * ((weights - prior_means) ** 2).sum()
    )
    return loss, power, weights[0].item(), weights[1:].tolist()
