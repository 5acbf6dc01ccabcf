import math
import random
from collections import Counter
from dataclasses import replace

import pytest

from faremill.llm import key_blocks, language_model
from faremill.llm.language_model import (
    END_TOKEN,
    TreeSettings,
    score_documents,
    train_language_model,
)
from faremill.llm.suffix_tree import NO_CONTEXT
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    lower,
    generate_text,
    split_words,
)


def generate_phrase_text(seed):
    """Generate random words mixed with two fixed trigrams whose first word determines the last."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(
            ["Red big apple", "blue big sea", generate_text(rng.random(), 2, 3000)]
        )
        for _ in range(40)
    )


TRAIN = [(i, generate_phrase_text(i)) for i in range(150)]
HELD_OUT = [(i, generate_phrase_text(i)) for i in range(150, 170)]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_documents_df(spark, TRAIN + EDGE_CASE_ROWS[:5]))


@pytest.fixture(scope="module")
def tree(model):
    """Return the model's n-gram probabilities and state backoff weights, keyed by word tuple."""
    rows = model.levels[0].sequences.collect()
    ngrams = unigrams = {row.key: (row.word,) for row in rows}
    probabilities = {ngrams[row.key]: row.chance for row in rows}
    backoffs = {(): 1 / model.mass}
    for level in model.levels[1:]:
        backoffs |= {ngrams[row.key]: row.backoff for row in level.states.collect()}
        contexts = {row.id: ngrams[row.key] for row in rows if row.id != NO_CONTEXT}
        rows = level.sequences.collect()
        ngrams = {
            row.key: contexts[row.key // model.width] + unigrams[row.key % model.width]
            for row in rows
        }
        probabilities |= {ngrams[row.key]: row.chance for row in rows}
    return probabilities, backoffs


def chance(tree, ngram):
    probabilities, backoffs = tree
    if not ngram:
        return 1
    return probabilities.get(ngram) or backoffs.get(ngram[:-1], 1) * chance(
        tree, ngram[1:]
    )


def tokenize(text):
    return [*split_words(lower(text)), None]


def test_counts_and_base_scores_are_exact(spark, model):
    counts = Counter(
        token for row in TRAIN + EDGE_CASE_ROWS[:5] for token in tokenize(row[1])
    )
    total = counts.total()

    def make_expected_row(doc_id, text, *_):
        tokens = tokenize(text)
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            round(base_score, 4),
        )

    rows = TRAIN + HELD_OUT + EDGE_CASE_ROWS
    scored = score_documents(make_documents_df(spark, rows), model).collect()
    assert Counter((*row[:4], round(row.base_score, 4)) for row in scored) == Counter(
        make_expected_row(*row) for row in rows
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_held_out_text_scores_above_baseline_and_reversed_text(spark, model):
    reversed_rows = [
        (-doc_id, " ".join(reversed(text.split()))) for doc_id, text in HELD_OUT
    ]
    scored = {
        row.doc_id: row
        for row in score_documents(
            make_documents_df(spark, HELD_OUT + reversed_rows), model
        ).collect()
    }
    assert all(
        scored[doc_id].score > scored[doc_id].base_score > scored[-doc_id].score
        for doc_id, _ in HELD_OUT
    )


def test_retains_only_contexts_that_diverge_from_their_suffix(tree):
    _, retained = tree
    assert ("red", "big") in retained and ("blue", "big") in retained
    assert ("big", "apple") not in retained and ("sea", "red") not in retained


def test_next_token_probabilities_sum_to_one(tree):
    vocabulary = [*(ngram[0] for ngram in tree[0] if len(ngram) == 1), "unknown"]
    for context in ["", "big", "red big", "sea blue big", "apple apple", "big sea"]:
        assert sum(
            chance(tree, (END_TOKEN, *context.split(), token)) for token in vocabulary
        ) == pytest.approx(1)


def test_scores_each_token_using_longest_retained_suffix(
    spark, model, tree, monkeypatch
):
    monkeypatch.setattr(key_blocks, "KEYS_PER_TURN", 100)
    texts = [row[1] for row in TRAIN + HELD_OUT + EDGE_CASE_ROWS]
    scored = (
        score_documents(make_documents_df(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, scored, strict=True):
        tokens = (END_TOKEN, *split_words(lower(text)), END_TOKEN)
        expected = sum(
            math.log10(chance(tree, tokens[max(i - 3, 0) : i + 1]))
            for i in range(1, len(tokens))
        )
        assert row.score == pytest.approx(expected, rel=1e-9)


def test_learns_ngrams_at_minimum_counts_in_large_corpus(spark):
    rare_rows = (
        [(0, "red big apple")] * 16
        + [(0, "red big plum")] * 4
        + [(0, "blue big sea")] * 20
    )
    filler_df = spark.range(900).selectExpr("repeat('a ', 10000) AS text")
    model = train_language_model(
        make_documents_df(spark, rare_rows).select("text").union(filler_df)
    )
    eval_df = make_documents_df(
        spark,
        list(
            enumerate(["red big plum", "red big sea", "blue big sea", "blue big plum"])
        ),
    )
    red_plum, red_sea, blue_sea, blue_plum = (
        row.score for row in sorted(score_documents(eval_df, model).collect())
    )
    assert red_plum > blue_plum + 0.5 and blue_sea > red_sea + 0.5


def test_counts_ngram_only_if_its_suffix_is_retained(spark, monkeypatch):
    def count_keys_spy(blocks, buckets, min_count):
        candidate_counts.append(key_blocks.count_keys(blocks, buckets, 1).count())
        return key_blocks.count_keys(blocks, buckets, min_count)

    candidate_counts = []
    monkeypatch.setattr(language_model, "count_keys", count_keys_spy)
    texts = [
        *(f"red big once{i}" for i in range(30)),
        *["red big plum"] * 4,
        "red big red",
    ]
    model = train_language_model(
        make_documents_df(spark, list(enumerate(texts))), TreeSettings(depth=2)
    )
    # Two rare bigrams, "big red" and "red" + END_TOKEN, are counted then pruned; trigrams ending in either are skipped.
    assert candidate_counts == [5, 2]
    counts = [
        sorted(row["count"] for row in level.sequences.collect())
        for level in model.levels[1:]
    ]
    assert counts == [[4, 35, 35], [4, 35]]


def test_reads_each_level_once_across_lookup_passes(spark, model, monkeypatch):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_documents_df(spark, HELD_OUT)
    rows_read = spark.sparkContext.accumulator(0)
    expected = sorted(score_documents(docs, model).collect())
    monkeypatch.setattr(key_blocks, "KEYS_PER_TURN", 100)
    levels = [
        replace(
            level,
            sequences=level.sequences.mapInArrow(count_rows, level.sequences.schema),
        )
        for level in model.levels
    ]
    assert (
        sorted(score_documents(docs, replace(model, levels=tuple(levels))).collect())
        == expected
    )
    assert rows_read.value == sum(level.sequences.count() for level in model.levels)


def test_handles_empty_input(spark, model):
    assert score_documents(make_documents_df(spark, []), model).count() == 0
    empty_model = train_language_model(make_documents_df(spark, []))
    assert tuple(
        score_documents(
            make_documents_df(spark, [(1, "two words")]), empty_model
        ).first()
    ) == (1, 3, 0, 0, 0.0, 0.0)
