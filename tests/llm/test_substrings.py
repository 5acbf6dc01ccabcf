import random
from collections import Counter

import pytest

from faremill.llm.lempel_ziv import ReferenceBlock
from faremill.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    mutate_text,
    generate_text,
    split_words,
)


def brute_force_deduplicate(rows, window):
    def get_windows(words):
        return [
            (start, tuple(words[start : start + window]))
            for start in range(len(words) - window + 1)
        ]

    first_doc_ids = {}
    for doc_id, text, *_ in sorted(
        row[:2] for row in rows if row[0] is not None and row[1]
    ):
        for _, passage in get_windows(split_words(text)):
            first_doc_ids.setdefault(passage, doc_id)
    for doc_id, text, *_ in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, passage in get_windows(words)
            if doc_id is not None and first_doc_ids[passage] < doc_id
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_matches_brute_force(spark, rows, window=50, **options):
    actual = remove_repeated_passages(
        make_documents_df(spark, rows), window, **options
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_deduplicate(rows, window))
    return {row.doc_id: row.n_removed for row in actual}


def test_finds_window_spanning_factor_boundary():
    block = ReferenceBlock(3)
    block.add(tuple("abcd"))
    block.add(tuple("cde"))
    assert list(block.factors(tuple("xabcdey"))) == [(1, 5), (3, 6)]


def test_handles_repeated_passages_duplicates_and_edge_cases(spark):
    passage = generate_text("passage", 50)
    rows = [
        (1, f"{generate_text(1, 20)} {passage} {passage}"),
        (
            2,
            f"{generate_text(2, 9)} {passage.replace(' ', '\n\t')} {generate_text(3, 9)}",
        ),
        (3, f"{generate_text(4, 30)} {passage.rpartition(' ')[0]}"),
        (4, passage.upper()),
        (10_000, mutate_text(generate_text("long", 30_000), 0, 200)),
        (10_001, "again " * 51),
        (10_002, generate_text("no id", 60) + " " + generate_text("two texts", 55)),
        *EDGE_CASE_ROWS,
    ]
    removed_counts = assert_matches_brute_force(spark, rows)
    assert [
        removed_counts[doc_id] for doc_id in (1, 2, 3, 4, 9007, 10_001, 10_002)
    ] == [0, 50, 0, 0, 0, 51, 55]


def test_finds_all_duplicates_with_skewed_seed_keys(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "29"})
    passage = generate_text("boilerplate", 70)
    rng = random.Random(0)
    boilerplate_texts = [
        f"{generate_text(i % 40, 25)} {passage} {generate_text(-i, rng.randrange(30))}"
        for i in range(120)
    ]
    texts = [
        *boilerplate_texts,
        *(mutate_text(generate_text("copied", 200), i, i % 3) for i in range(120)),
        *["ha " * 2000] * 3,
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, list(enumerate(texts)), block_pieces=16)


@pytest.mark.parametrize("window", [1, 12])
def test_handles_two_word_vocabulary(spark, window):
    assert_matches_brute_force(
        spark,
        [(i, generate_text(i, 80, vocabulary=2)) for i in range(40)],
        window,
        block_pieces=20,
    )


def test_handles_empty_input(spark):
    assert assert_matches_brute_force(spark, []) == {}
