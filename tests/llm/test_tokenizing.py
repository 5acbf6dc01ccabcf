import os
import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from faremill.llm.piece_model import PieceModel, load_model
from faremill.llm.tokenizing import DEFAULT_MODEL, decode_documents, encode_documents
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df

MODEL_BYTES = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_proto=MODEL_BYTES)


def assert_matches_sentencepiece(texts):
    model = load_model(MODEL_BYTES)
    for text, ids in zip(texts, model.encode(texts).to_pylist(), strict=True):
        assert ids == REFERENCE_TOKENIZER.encode(text), text
        assert model.decode(np.array(ids, int)) == REFERENCE_TOKENIZER.decode(ids)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" \n\t▁=-*aeinrst01é<>/"), max_size=5))
def test_arbitrary_text_matches_sentencepiece(texts):
    assert_matches_sentencepiece(texts)


def test_merge_ties_in_repeated_characters_match_sentencepiece():
    runs = [char * length for char in " ▁=-.*a\n" for length in range(70)]
    assert_matches_sentencepiece(
        [
            f"{prefix}{run}{suffix}"
            for run in runs
            for prefix in ("", "x")
            for suffix in ("", "the")
        ]
    )


def test_concatenated_pieces_and_literal_special_tokens_match_sentencepiece():
    rng = random.Random(0)
    pieces = [
        REFERENCE_TOKENIZER.id_to_piece(token_id)
        for token_id in range(len(REFERENCE_TOKENIZER))
    ]
    assert_matches_sentencepiece(
        pieces + ["".join(rng.choices(pieces, k=4)) for _ in range(5000)]
    )


def test_decoding_random_ids_matches_sentencepiece():
    rng = random.Random(0)
    model = load_model(MODEL_BYTES)
    edge_case_ids = [
        0,
        1,
        2,
        35,
        259,
        261,
        262,
        28705,
        *(3 + byte for byte in "é▁😀".encode()),
        3 + 0xED,
        3 + 0xFF,
    ]
    for _ in range(5000):
        ids = rng.choices(edge_case_ids, k=rng.randint(1, 6))
        assert model.decode(np.array(ids)) == REFERENCE_TOKENIZER.decode(ids), ids


def test_edge_case_rows_round_trip(spark):
    encoded_df = encode_documents(make_documents_df(spark, EDGE_CASE_ROWS), decode=True)
    for (doc_id, text, _), row in zip(
        EDGE_CASE_ROWS, decode_documents(encoded_df).collect(), strict=True
    ):
        assert (row.doc_id, row.ids, row.n_tokens) == (
            doc_id,
            REFERENCE_TOKENIZER.encode(text or ""),
            len(row.ids),
        )
        assert row.decoded == row.text == (text or "")
    assert encode_documents(make_documents_df(spark, [])).count() == 0


def test_invalid_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([262, None],), ([-1],), ([32_000],), ([],)], "ids array<int>"
    )
    assert [row.text for row in decode_documents(ids_df).collect()] == [
        None,
        None,
        None,
        None,
        "",
    ]


def test_rejects_non_bpe_model():
    with pytest.raises(ValueError, match="not a BPE model"):
        PieceModel(b"")
