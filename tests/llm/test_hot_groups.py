"""Results must not change when lookup tables are too big to broadcast and hot keys are salted, as on a large corpus."""

from collections import Counter

import pytest

from faremill.llm.language_model import score_documents, train_language_model
from faremill.llm.mixing import assign_round_robin_weights, plan_mix
from faremill.llm.simhash import simhash_components
from faremill.llm.substrings import remove_repeated_passages
from faremill.llm.surrogates import pseudonymize
from faremill.operators import joins
from faremill.session import materialize
from tests.llm.corpora import make_documents_df, mutate_text, generate_text

# The email address and the pseudonymization key are fake test values.
DUPLICATED_TEXT = f"{generate_text('hot', 300)} jo@example.com"
ROWS = [(i, generate_text(i, 20 + i), "news") for i in range(30)]
ROWS += [
    (100 + i, mutate_text(DUPLICATED_TEXT, i, i % 3 == 0), None) for i in range(45)
]
ROWS += [
    (None, DUPLICATED_TEXT, None),
    (101, DUPLICATED_TEXT, None),
    (200, None, "web"),
]


def scores_under_a_model_of_news(docs):
    scores_df = score_documents(
        docs, train_language_model(docs.where("source = 'news'"))
    )
    return scores_df.selectExpr("doc_id", "n_known", "round(score, 6)")


OPERATORS = {
    "scores": scores_under_a_model_of_news,
    "near copies": simhash_components,
    "mix": lambda docs: plan_mix(docs, assign_round_robin_weights(docs, (1, 2, 3))),
    "passages": remove_repeated_passages,
    "surrogates": lambda docs: pseudonymize(docs, "test key"),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_salted_joins_do_not_change_results(spark, monkeypatch, operator):
    docs = materialize(make_documents_df(spark, ROWS))
    expected = Counter(operator(docs).collect())
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(joins, "SAMPLE_STRIDE", 2)
    assert Counter(operator(docs).collect()) == expected and expected.total() == len(
        ROWS
    )
