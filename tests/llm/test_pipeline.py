import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from faremill.llm.frames import stored
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)

# The toxic word and the email address are fake test values.
CLEAN_ROWS = [(i, generate_text(i, 60), "web" if i % 4 else "news") for i in range(80)]
TOXIC_ROWS = [(100 + i, f"{generate_text(-i, 40)} grumph", "web") for i in range(1, 21)]
DUPLICATE_ROW = (200, CLEAN_ROWS[7][1].upper(), "news")
PII_ROW = (201, f"{generate_text('personal', 50)} jo@example.com", "ünï")


def write_tables(spark, data_dir, rows):
    docs = make_documents_df(spark, rows).selectExpr(
        "*", "CAST(length(text) AS long) AS n_chars"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(row[0], int(row in TOXIC_ROWS)) for row in CLEAN_ROWS + TOXIC_ROWS]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return docs


def test_stages_transform_rows_and_preserve_document_schema(spark, tmp_path):
    docs = write_tables(
        spark,
        tmp_path,
        [*CLEAN_ROWS, *TOXIC_ROWS, DUPLICATE_ROW, PII_ROW, *EDGE_CASE_ROWS],
    )
    stage_dfs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], str(tmp_path)), name))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduped, pseudonymized, mixed, tokenized = (
        df.collect() for df in stage_dfs
    )

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert count_ids(raw) - count_ids(non_toxic) == Counter(
        row[0] for row in TOXIC_ROWS
    )
    assert count_ids(non_toxic) - count_ids(deduped) == Counter(
        [200, 9002, 9003, 9008, 9009]
    )
    assert [row.doc_id for row in set(pseudonymized) - set(deduped)] == [201] and len(
        pseudonymized
    ) == len(deduped)
    assert set(mixed) < set(pseudonymized) and count_ids(mixed)[201] == 3
    assert all(split_words(row.text) and row.n_chars == len(row.text) for row in mixed)
    expected = Counter(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in tokenized) == expected


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_returns_no_rows_without_training_text(spark, tmp_path, rows):
    write_tables(spark, tmp_path, rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
