import random

import pytest

from faremill.llm.lexicon_fit import fit_lexicon
from faremill.llm.toxicity import (
    EXCEPTIONS,
    Lexicon,
    PhraseMatcher,
    drop_toxic,
    folded_words,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    mutate_text,
    generate_text,
)

# The insults and their obfuscated spellings are synthetic test data.
LEXICON = Lexicon({"idiot": 6.0, "loser": 6.0, "trash": 6.0, "shut up": 6.0})
SYNTHETIC_INSULTS = ["grumph", "znarf", "wöck"]


def count_term_matches(text):
    terms = list(LEXICON.weights)
    return {
        terms[index]: count
        for index, count in PhraseMatcher(terms, EXCEPTIONS)
        .matches(folded_words(text))
        .items()
    }


@pytest.mark.parametrize(
    "text",
    [
        "IDIOT!!",
        "1d10t",
        "id!ot$$$",
        "іdіоt",
        "ｉｄｉｏｔ",
        "ídïot",
        "id​iot",
        "idio7.",
    ],
)
def test_obfuscated_spellings_are_normalized(text):
    assert count_term_matches(f"you {text} there") == {"idiot": 1}


def test_matches_whole_words_and_phrases_unless_allowlisted():
    assert count_term_matches("1oser loser, closer to the idiotic. Shut\n up!") == {
        "loser": 2,
        "shut up": 1,
    }
    assert count_term_matches("an idiot-proof Trash Can") == {}
    assert count_term_matches("trash in the trash can, trash") == {"trash": 2}
    assert folded_words("1051 $30") == ["1051", "30"]


def test_same_match_scores_lower_in_longer_document(spark):
    rows = [
        (1, "idiot " + generate_text(0, 5)),
        (2, "idiot " + generate_text(0, 3000)),
        (3, generate_text(0, 3000)),
    ]
    short_doc, long_doc, clean_doc = (
        score_toxicity(make_documents_df(spark, rows), LEXICON)
        .orderBy("doc_id")
        .collect()
    )
    assert 1 >= short_doc.score > 0.5 > long_doc.score > clean_doc.score >= 0
    assert (short_doc.predicted, long_doc.predicted) == (1, 0)


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark):
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "what a l0ser")])
    assert sorted(map(str, drop_toxic(docs, LEXICON).collect())) == sorted(
        map(str, docs.collect()[:-1])
    )
    assert score_toxicity(make_documents_df(spark, []), LEXICON).count() == 0


def test_fitted_lexicon_is_accurate_on_held_out_documents(spark):
    rng = random.Random(0)
    insults = [
        rng.choices(SYNTHETIC_INSULTS, k=rng.randint(1, 3) * (doc_id % 7 == 0))
        for doc_id in range(900)
    ]
    rows = [
        (doc_id, " ".join([generate_text(doc_id, rng.randint(5, 400)), *terms]))
        for doc_id, terms in enumerate(insults)
    ]
    near_duplicates = [
        (1000 + i, mutate_text(generate_text("copied", 200), i, 1) + " znarf")
        for i in range(200)
    ]
    labels = [(doc_id, int(bool(insults[doc_id]))) for doc_id in range(600)] + [
        (row[0], 1) for row in near_duplicates
    ]
    labels += [(9001, 0), (9008, None), (None, 1), (777_777, 1)]
    docs = make_documents_df(spark, rows + near_duplicates + EDGE_CASE_ROWS)
    lexicon = fit_lexicon(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    predictions = score_toxicity(
        docs.where("doc_id BETWEEN 600 AND 899"), lexicon
    ).collect()
    assert sum(row.predicted != bool(insults[row.doc_id]) for row in predictions) <= 2


def test_labels_override_default_lexicon_except_for_unseen_terms(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {'grumph' if doc_id % 5 == 0 else 'bitch'}",
        )
        for doc_id in range(200)
    ]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)],
        "doc_id long, toxic int",
    )
    lexicon = fit_lexicon(make_documents_df(spark, rows), labels)
    docs = make_documents_df(
        spark,
        [
            (1, "the bitch had six puppies"),
            (2, "du Arschl0ch, du Vollidiot"),
            (3, "grumph"),
        ],
    )
    assert [row.doc_id for row in drop_toxic(docs, lexicon).collect()] == [1]
    assert [row.doc_id for row in drop_toxic(docs).collect()] == [3]


@pytest.mark.parametrize("labels", [[], [(9004, 1)], [(9004, 1), (9005, 0)]])
def test_insufficient_labels_cause_no_false_positives(spark, labels):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    lexicon = fit_lexicon(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert drop_toxic(docs, lexicon).count() == len(EDGE_CASE_ROWS)
