import base64
import random
from itertools import pairwise

from pyspark.sql import functions as F

from faremill.llm.syncmers import (
    SyncmerSettings,
    fingerprint_documents,
    fingerprint_similarity,
    matching_offsets,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text


def compare_texts(spark, left, right):
    pair_df = spark.createDataFrame([(left, right)], "left string, right string")
    anchors = pair_df.select(
        *(SyncmerSettings().anchors(side).alias(side) for side in pair_df.columns)
    )
    return anchors.select(
        fingerprint_similarity(anchors.left, anchors.right),
        matching_offsets(anchors.left, anchors.right),
    ).first()


def test_anchors_are_closed_syncmers(spark):
    words = generate_text(0, 400, vocabulary=6).split()
    smers = (
        spark.createDataFrame(list(pairwise(words)), "a string, b string")
        .select(F.hash("a", "b"))
        .collect()
    )
    expected_offsets = [
        i
        for i in range(len(words) - 6)
        if min(smers[i : i + 6]) in (smers[i], smers[i + 5])
    ]
    row = fingerprint_documents(
        make_documents_df(spark, [(1, " ".join(words))]), SyncmerSettings(k=7, s=2)
    ).first()
    assert [anchor.offset for anchor in row.anchors] == expected_offsets
    assert (
        max(current - previous for previous, current in pairwise(expected_offsets))
        <= 7 - 2
    )
    assert row.fingerprint == "".join(
        dict.fromkeys(f"{anchor.hash % 2**32:08X}" for anchor in row.anchors)
    )


def test_passage_anchors_are_independent_of_context(spark):
    passage = generate_text("passage", 100)
    similarity, matches = compare_texts(
        spark,
        f"{generate_text(1, 30)} {passage} {generate_text(2, 70)}",
        f"{generate_text(3, 100)}\n{passage}",
    )
    assert 0.2 < similarity < 0.45
    assert len(matches) > 30 and {match.right - match.left for match in matches} == {70}


def test_similarity_ranges_from_zero_to_one(spark):
    assert (
        compare_texts(spark, generate_text(1, 200), generate_text(1, 200))[0]
        == compare_texts(spark, None, "")[0]
        == 1
    )
    assert (
        compare_texts(spark, generate_text(1, 200), generate_text(2, 200))
        == compare_texts(spark, "one", "two")
        == (0, [])
    )
    cjk_text = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(200))
    assert compare_texts(spark, cjk_text, cjk_text[11:])[0] > 0.8


def test_short_texts_use_character_level_similarity(spark):
    similarity, matches = compare_texts(
        spark, "quarterly revenue rose sharply", "our quarterly revenue fell"
    )
    assert 0.2 < similarity < 1 and {match.right - match.left for match in matches} == {
        1
    }
    assert compare_texts(
        spark, "quarterly revenue rose sharply", "nobody walks home tonight"
    ) == (0, [])


def test_long_texts_without_whitespace_use_character_level_similarity(spark):
    # Synthetic test data: base64-encoded random bytes.
    text_a, text_b = (
        base64.b64encode(random.Random(seed).randbytes(900)).decode() for seed in (1, 2)
    )
    similarity, matches = compare_texts(spark, text_a, text_b[:600] + text_a[:600])
    assert 0.25 < similarity < 0.45 and {
        match.right - match.left for match in matches
    } == {600}


def test_fingerprints_edge_case_rows_without_python_udf_or_shuffle(spark):
    result_df = fingerprint_documents(make_documents_df(spark, EDGE_CASE_ROWS))
    rows = result_df.collect()
    assert [row.doc_id for row in rows] == [row[0] for row in EDGE_CASE_ROWS]
    assert all(row.fingerprint and len(row.fingerprint) % 8 == 0 for row in rows)
    assert rows[5].anchors[-1].offset > 29_990
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert fingerprint_documents(make_documents_df(spark, [])).count() == 0
