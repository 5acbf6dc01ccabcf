"""Queries that run the corpus operators on a data directory's tables. Each public query takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.llm.language_model import score_documents, train_language_model
from faremill.llm.lexicon_fit import fit_lexicon
from faremill.llm.mixing import assign_round_robin_weights, plan_mix
from faremill.llm.neighbours import nearest_neighbours
from faremill.llm.simhash import simhash_components
from faremill.llm.substrings import remove_repeated_passages
from faremill.llm.surrogates import pseudonymize
from faremill.llm.tokenizing import encode_documents
from faremill.llm.toxicity import Lexicon, score_toxicity
from faremill.llm.warc import read_warc, resolve_revisits, write_warc
from faremill.session import make_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
SURROGATE_KEY_SETTING = "spark.faremill.surrogate.secret"
# Anyone can recompute surrogates made with this default key. Configure the setting above before releasing a corpus.
PUBLIC_SURROGATE_KEY = "faremill"
QUERY_STRIDE = 20
NEIGHBOURS = 20


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component at Hamming distance <= 3."""
    return simhash_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels in the ``held_out`` fold (one of five) are not used to fit the lexicon."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, train_toxicity_lexicon(docs, data_dir))
    return scores.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix with source weights 1, 2 and 3 assigned round-robin."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through a new WARC archive and return each payload's size, digest and storage location."""
    path = make_scratch_path(spark, "archive")
    write_warc(read_table(spark, data_dir, "pages"), path)
    payload_stats = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = (
        read_warc(spark, path).withColumns(payload_stats).drop("payload", "file", "url")
    )
    resolved = resolve_revisits(records, list(payload_stats))
    return resolved.select(
        "page_id", *payload_stats, "record_type", F.col("original").alias("refers_to")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained without the 1-in-7 ``held_out`` fold."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    scores = score_documents(docs, train_language_model(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with checksums of the token ids and the decoded text."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a checksum of the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the number of replacements."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, get_pseudonymization_key(spark), count_as="n_replaced")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Fit a toxicity lexicon on ``docs`` using four of the five folds of the labels table."""
    return fit_lexicon(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~_in_fold(0, 5))
    )


def get_pseudonymization_key(spark: SparkSession) -> str:
    """Return the pseudonymization key from the session config, falling back to the public default."""
    return spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_SURROGATE_KEY)


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
