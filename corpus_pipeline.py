"""Converts raw documents to training token ids: toxicity filtering, deduplication, pseudonymization, source mixing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All stages except the last
preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.llm.frames import stored
from faremill.llm.mixing import assign_round_robin_weights, mix_sources
from faremill.llm.queries import (
    SOURCE_WEIGHTS,
    train_toxicity_lexicon,
    read_table,
    get_pseudonymization_key,
)
from faremill.llm.simhash import drop_near_duplicates
from faremill.llm.surrogates import pseudonymize
from faremill.llm.tokenizing import encode_documents
from faremill.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_lexicon(docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster.

    Texts with no words form a single cluster. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def with_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars`` if present. All rows are kept, and null texts stay null."""
    pseudonymized = pseudonymize(docs, get_pseudonymization_key(spark))
    return (
        pseudonymized.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else pseudonymized
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match round-robin source weights of 1, 2 and 3. Texts with no words are dropped."""
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens`` and a checksum of the decoded text. Null texts have no token ids."""
    encoded = encode_documents(docs, decode=True)
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", with_surrogates),
    ("source_mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
