"""Toxicity scores from a weighted lexicon, matched with Aho-Corasick on text normalized to remove obfuscation."""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.llm.text import text_or_empty
from faremill.shipping import ship_package

# Cyrillic and Greek homoglyphs, each paired with the Latin letter it resembles.
HOMOGLYPHS = dict(
    "аa вb еe кk мm нh оo рp сc тt уy хx ѕs іi јj ԁd ԛq ԝw αa βb εe ηn ιi κk νv οo ρp τt υu χx ωw "
    "Ζz Ηh Μm Νn Υy ıi ɡg".split()
)
# Leetspeak digits and symbols. Because 1 can mean either i or l, matching treats those two letters as equal.
LEET_SUBSTITUTIONS = dict("0o 1i 3e 4a 5s 7t 8b 9g @a $s !i".split())
# Allowlist of common phrases in which an insulting word is harmless.
EXCEPTIONS = (
    "class clown",
    "clown fish",
    "dumb luck",
    "fool proof",
    "garbage collection",
    "idiot proof",
    "idiot savant",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)
# Common insults in English, German, French and Spanish, by weight. One high-weight match or two low-weight matches
# are enough to classify a short text as toxic.
INSULTS = {
    6.0: "asshole, bastard, bitch, cretin, dickhead, dumbass, fuck off, fuck you, go to hell, idiot, idiots, imbecile, "
    "kill yourself, moron, morons, motherfucker, piece of shit, scumbag, "
    "arschloch, dummkopf, halt die fresse, vollidiot, wichser, "
    "abruti, connard, connasse, salope, ta gueule, "
    "cabrón, gilipollas, hijo de puta, idiota, pendejo",
    2.5: "dumb, fool, jerk, loser, pathetic, scum, shut up, stupid, worthless, trottel, débile, estúpido",
}
PIVOT_WORDS = 100
THRESHOLD = 0.5

_LEET_PATTERN = re.compile(r"[0-9@$!]+")
_LEET_TO_LETTERS = str.maketrans(LEET_SUBSTITUTIONS)
_SYMBOLS_TO_SPACES = str.maketrans("@$!", "   ")


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases, and the exception phrases within which matches are ignored.

    The log odds of a text are ``bias`` plus the total weight of all matches times ``length_factor``.
    """

    weights: Mapping[str, float]
    bias: float = -3.0
    length_power: float = 0.5
    exceptions: Sequence[str] = EXCEPTIONS


COMMON_INSULTS = Lexicon(
    {term: weight for weight, terms in INSULTS.items() for term in terms.split(", ")}
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = COMMON_INSULTS) -> DataFrame:
    """Return ``doc_id``, ``score`` between 0 and 1, and ``predicted``, which is 1 if the score is at least 0.5.

    The score depends only on the full text and requires no shuffle. Null and empty texts score as texts with no
    matches. Duplicate rows and rows with a null id are processed normally, other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    ship_package(docs.sparkSession)
    scored = docs.select("doc_id", _toxicity_score(lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, lexicon: Lexicon = COMMON_INSULTS) -> DataFrame:
    """Keep only the rows for which ``score_toxicity`` predicts 0, preserving all columns."""
    ship_package(docs.sparkSession)
    return docs.where(_toxicity_score(lexicon) < THRESHOLD)


def folded_words(text: str) -> list[str]:
    """Split text into case-folded words, stripping accents and punctuation and normalizing homoglyphs and leetspeak."""
    return _LEET_PATTERN.sub(
        _normalize_leetspeak, text.translate(_CHAR_FOLDING_TABLE)
    ).split()


def length_factor(word_count, power: float):
    """Return the length normalization factor for match weights, given a word count or an array of word counts."""
    return (1 + word_count / PIVOT_WORDS) ** -power


class PhraseMatcher:
    """An Aho-Corasick automaton that finds whole words and phrases outside the exception phrases."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for term_id, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if words := folded_words(phrase):
                padded = _to_match_string(words)
                self._automaton.add_word(padded, (term_id, len(padded)))
        self._automaton.make_automaton()

    def matches(self, words: list[str]) -> Counter[int]:
        """Count the occurrences of each term in the normalized words, keyed by term index."""
        hits = (
            self._automaton.iter(_to_match_string(words))
            if len(self._automaton)
            else ()
        )
        counts, exception_end = Counter(), -1
        for _, neg_end, term_id in sorted(
            (end - length, -end, term_id) for end, (term_id, length) in hits
        ):
            if term_id is None:
                exception_end = max(exception_end, -neg_end)
            elif -neg_end > exception_end:
                counts[term_id] += 1
        return counts


class _CharFoldingTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's normalized form."""

    def __missing__(self, code_point: int) -> str:
        decomposed = "".join(
            HOMOGLYPHS.get(char, char)
            for char in unicodedata.normalize("NFKD", chr(code_point))
        ).casefold()
        base_chars = (
            HOMOGLYPHS.get(char, char)
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Cf")
        )
        self[code_point] = "".join(
            char if char.isalnum() or char in LEET_SUBSTITUTIONS else " "
            for char in base_chars
        )
        return self[code_point]


_CHAR_FOLDING_TABLE = _CharFoldingTable()


def _normalize_leetspeak(run: re.Match) -> str:
    """Convert digits and symbols to letters when adjacent to a letter. Trailing symbols are treated as punctuation."""
    text, matched = run.string, run[0]
    if text[run.end() : run.end() + 1].isalpha():
        is_mid_word = text[run.start() - 1 : run.start()].isalpha()
        return (matched if is_mid_word else matched.lstrip("!")).translate(
            _LEET_TO_LETTERS
        )
    digits = matched.translate(_SYMBOLS_TO_SPACES)
    return (
        digits.translate(_LEET_TO_LETTERS)
        if text[run.start() - 1 : run.start()].isalpha()
        else digits
    )


def _to_match_string(words: list[str]) -> str:
    return f" {' '.join(words)} ".replace("l", "i")


def _toxicity_score(lexicon: Lexicon) -> Column:
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        matcher = PhraseMatcher(lexicon.weights, lexicon.exceptions)
        weights = list(lexicon.weights.values())
        scores = []
        for text in texts:
            words = folded_words(text.as_py())
            total_weight = sum(
                weights[term_id] * count
                for term_id, count in matcher.matches(words).items()
            )
            log_odds = lexicon.bias + total_weight * length_factor(
                len(words), lexicon.length_power
            )
            scores.append((1 + math.tanh(log_odds / 2)) / 2)
        return pa.array(scores, pa.float64())

    return toxicity(text_or_empty())
