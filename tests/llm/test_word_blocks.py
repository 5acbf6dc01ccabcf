"""Tests that packing words into blocks is lossless and gives the same results as row-level processing."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faremill.llm import language_model, word_blocks
from faremill.llm.key_blocks import pack, unpack
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    lower,
    generate_text,
    split_words,
)


@pytest.mark.parametrize(
    "numbers", [[], [0, 0], [255, 256], [2**40, 1], [-1, 2**62], [0.5, -0.0]]
)
def test_packed_numbers_of_any_width_round_trip(numbers):
    values = np.array(numbers)
    assert unpack(pa.scalar(pack(values)), values.dtype).tobytes() == values.tobytes()


@pytest.mark.parametrize(
    "listed", [[""], ["", "a"], ["a\0b", "na\u00efve\u00a0one", ""]]
)
def test_packed_words_round_trip(listed):
    assert (
        word_blocks.unpack_words(
            pa.scalar(word_blocks.pack_words(pa.array(listed)))
        ).to_pylist()
        == listed
    )


def test_blocks_emit_one_row_per_bucket_and_word_counts_are_exact(spark):
    rows = [(0, generate_text(0, 5_000, 3_000)), *EDGE_CASE_ROWS]
    blocks = language_model._tokenize_into_blocks(
        make_documents_df(spark, rows).coalesce(1)
    )
    assert word_blocks._build_requests(blocks, 5).count() == 5 * blocks.count()
    word_counts = (
        word_blocks.count_words(blocks, 5)
        .withColumn("bucket", F.pmod(F.xxhash64("word"), 5))
        .collect()
    )
    expected = Counter(
        word for row in rows for word in (*split_words(lower(row[1])), "")
    )
    assert sorted(row[:2] for row in word_counts) == sorted(expected.items())
    assert len({row.key for row in word_counts}) == len(expected)
    assert all(
        row.key % 5 == row.bucket if row.word else row.key == 0 for row in word_counts
    )
