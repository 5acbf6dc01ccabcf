"""Validate query results on the sample tables against SQL, SentencePiece and brute-force references."""

import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from faremill.llm import queries, queries_sql
from tests.compare import assert_same_rows, run_sql
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_tokenizing import REFERENCE_TOKENIZER


@pytest.fixture(scope="module")
def corpus(sample_dir, tmp_path_factory):
    """Return a directory of the sf0.01 sample tables, with null and duplicate rows appended."""
    output_dir = tmp_path_factory.mktemp("corpus")
    extra_rows = {
        "documents": [{"doc_id": 5000}, {"doc_id": 5001, "text": ""}],
        "pages": [
            {"page_id": 5000},
            *(
                {"page_id": page_id, "html": "é" * 500}
                for page_id in (5001, 5002, 5003)
            ),
        ],
        "embeddings": [{"vec_id": 5000}],
        "labels": [{"doc_id": 5000}],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(sample_dir.parent / "sf0.01" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def texts(corpus):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", ["archived_pages", "repeated_passage_removal"])
def test_query_matches_reference_sql(spark, corpus, name):
    assert_same_rows(
        getattr(queries, name)(spark, corpus),
        run_sql(getattr(queries_sql, name.upper()), corpus),
    )


def test_fingerprints_match_reference_simhash(spark, corpus, texts):
    actual = queries.near_duplicate_components(spark, corpus).collect()
    assert {row.doc_id: int(row.fingerprint, 16) for row in actual} == {
        i: reference_simhash(text) for i, text in texts.items()
    }


def test_neighbours_match_brute_force(spark, corpus):
    table = pq.read_table(f"{corpus}/embeddings.parquet").drop_null().sort_by("vec_id")
    vectors = np.stack(table["embedding"].to_numpy()).astype(float)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    actual = (
        queries.embedding_neighbours(spark, corpus)
        .orderBy("query_id", "rank")
        .toPandas()
    )
    assert list(actual.vec_id) == list(
        np.argsort(-scores[::20], kind="stable")[:, :20].ravel()
    )


def test_token_digests_match_sentencepiece(spark, corpus, texts):
    encoded = {
        doc_id: REFERENCE_TOKENIZER.encode(text) for doc_id, text in texts.items()
    }
    expected = {
        (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(REFERENCE_TOKENIZER.decode(token_ids)),
        )
        for doc_id, token_ids in encoded.items()
    }
    assert set(map(tuple, queries.token_digests(spark, corpus).collect())) == expected


def test_toxicity_classifier_is_accurate_on_held_out_labels(spark, sample_dir):
    input_dir = str(sample_dir.parent / "sf0.1")
    scores_df = queries.toxicity_scores(spark, input_dir).join(
        queries.read_table(spark, input_dir, "labels"), "doc_id"
    )
    held_out = scores_df.where("held_out").toPandas()
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in held_out.doc_id)
    assert (
        held_out.predicted[held_out.toxic == 1].mean() > 0.85
        and held_out.predicted[held_out.toxic == 0].mean() < 0.02
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, corpus
):
    scores = queries.language_model_scores(spark, corpus).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.8


def test_every_source_is_within_one_word_of_target(spark, corpus):
    by_source = queries.source_mix(spark, corpus).toPandas().groupby("source")
    assert np.abs(by_source.taken.sum() - by_source.target.first()).max() < 1


def test_replaces_pii_and_leaves_other_documents_unchanged(spark, corpus, texts):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b|[0-9a-f]{40}"
    )
    actual = queries.pseudonymized_documents(spark, corpus).collect()
    assert sum(row.n_replaced for row in actual) > 50
    for row in actual:
        assert not any(
            mention in row.text for mention in pii_pattern.findall(texts[row.doc_id])
        )
        assert (
            re.search(r"\d\d", texts[row.doc_id])
            or (row.text or "") == texts[row.doc_id]
        )
