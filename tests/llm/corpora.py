"""Small test corpora. All text is synthetic."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally for intermediate results.
CLASHING_COLUMNS = (
    "bits fingerprint component_id score row copy copies size count position weight target word words seed block "
    "start stop checksum document kind value edits anchors ids doc origin toxic family payload digest shard key id"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = _make_word(rng.randrange(10**6, 10**7))
    return " ".join(words)


def make_documents_df(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows and add ``CLASHING_COLUMNS``."""
    df = spark.createDataFrame([(*row, "web")[:3] for row in rows], DOCUMENT_SCHEMA)
    return with_clashing_columns(df)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS))


def _make_word(word_id):
    return "".join(
        "ba ke di mo nu pe ra so tu vi".split()[int(digit)] for digit in str(word_id)
    )


EDGE_CASE_ROWS = [
    (9001, None, None),
    (9002, "", "web"),
    (9003, " \t\r\n\x0b\x0c ", "web"),
    (9004, "One", None),
    (9005, "  ÉCOLE Straße \x00 nul\x1cfield \U0001f600 漢字かな\n", "ünï"),
    (9006, generate_text("long", 30_000), "books"),
    (9007, "again " * 300, "web"),
    (9008, generate_text("twice", 70), "web"),
    (9008, generate_text("twice", 70), "web"),
    (9009, generate_text("one id", 60), "web"),
    (9009, generate_text("two texts", 60), "web"),
    (None, generate_text("no id", 60), "web"),
    (-5, "x" * 70_000, "web"),
    (2**63 - 1, "the largest id", "web"),
]
