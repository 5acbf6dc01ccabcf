"""Replaces PII with keyed, format-preserving surrogates, using only Spark SQL functions."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faremill.llm import entities
from faremill.llm.entities import (
    BIRTHDAY,
    CARD,
    EMAIL,
    HOUSE,
    IBAN,
    IPV4,
    IPV6,
    MAC,
    NAME,
    PHONE,
    SSN,
    STREET,
)
from faremill.llm.frames import let
from faremill.llm.names import FAMILY, FEMALE_FAMILY, FEMININE_ENDING, NAMES
from faremill.llm.text import text_bytes
from faremill.operators.joins import KEY_ROWS, broadcast_if_small, skew_join_with_counts
from faremill.session import materialize

MAX_ATTEMPTS = 64
# After this many collisions, assume the format's value space is nearly exhausted and let the surrogate grow one step.
ATTEMPTS_PER_LENGTH = 6
ENTITY_KEY_COLUMNS = ["scope", "kind", "value"]
# Scoped per document because many people share these values and a large corpus uses nearly all of them.
DOCUMENT_SCOPED_KINDS = [NAME, BIRTHDAY, STREET, HOUSE]
MAX_AGE_SHIFT = 2

# Regex character classes mapped to their replacement alphabets. The first matching class is used.
_DIGITS = {r"\d": "0123456789"}
_HEX_DIGITS = _DIGITS | {"[a-f]": "abcdef", "[A-F]": "ABCDEF"}
_CHARACTERS = _DIGITS | {
    "[aeiou]": "aeiou",
    "[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχω",
    r"\p{IsArabic}": "ابتجحدرزسشعفقكلمنهوي",
    r"\p{IsDevanagari}": "कखगचजटडतदनपबमयरलवशसह",
}
# The minimum value and the number of values for one-, two- and three-digit octets.
_OCTET_STARTS = [1, 10, 100]
_OCTET_COUNTS = [9, 90, 155]


def pseudonymize(docs: DataFrame, key: str, count_as: str | None = None) -> DataFrame:
    """Return ``docs`` with every mention detected in ``text`` by ``entities.find_mentions`` replaced.

    Surrogates are derived from a hash of the secret ``key`` and the entity. They preserve format, case, script,
    check digit validity, card network, name gender and approximate age. All spellings of an entity map to the same
    surrogate, and no surrogate collides with another or with a real value. These guarantees are corpus-wide, or
    per document for ``DOCUMENT_SCOPED_KINDS``. ``count_as`` names an output column for the replacement count.

    Texts without PII, including null and empty texts, are unchanged. Duplicate rows and rows with a null id are
    processed normally. All other columns pass through regardless of name. Empty input returns an empty DataFrame.
    """
    mentions = materialize(entities.find_mentions(docs))
    document_scope = F.when(
        F.col("kind").isin(DOCUMENT_SCOPED_KINDS), F.col("document")
    )
    mentions = mentions.withColumn("scope", F.struct(document_scope.alias("within")))
    edit = F.struct(
        "start",
        "stop",
        _match_original_format(F.col("surrogate"), F.col("written")).alias("surrogate"),
    )
    replacements = skew_join_with_counts(
        mentions,
        assign_surrogates(mentions, key),
        ENTITY_KEY_COLUMNS,
        spread_by=["document"],
    )
    edits = materialize(
        replacements.groupBy("document").agg(
            F.sort_array(F.collect_list(edit)).alias("edits")
        )
    )

    keyed_docs = docs.select(
        entities.document_key().alias("document"), F.struct("*").alias("row")
    )
    row = F.col("row").withField(
        "text", F.coalesce(_apply_edits(F.col("row.text"), F.col("edits")), "row.text")
    )
    if count_as:
        row = row.withField(count_as, F.coalesce(F.array_size("edits"), F.lit(0)))
    return (
        keyed_docs.join(broadcast_if_small(edits), "document", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Return a ``surrogate`` for every entity, keyed by ``scope``, ``kind`` and ``value``.

    Each attempt generates one candidate per pending entity. A candidate is rejected and retried if it collides with
    a real value, an assigned surrogate or a smaller value's candidate. ``key_rows`` is the entity's mention count.
    """
    role = F.min_by("role", F.array_position(F.lit(entities.NAME_ROLES), F.col("role")))
    pending = mentions.groupBy(ENTITY_KEY_COLUMNS).agg(
        F.coalesce(role, F.lit(FAMILY)).alias("role"), F.count("*").alias(KEY_ROWS)
    )
    real_values = pending.select(
        *ENTITY_KEY_COLUMNS, KEY_ROWS, F.col("value").alias("surrogate")
    )
    assigned = []
    collision_window = Window.partitionBy(
        "scope", "kind", F.upper("surrogate")
    ).orderBy("drawn", "value")
    for attempt in range(MAX_ATTEMPTS):
        if attempt % ATTEMPTS_PER_LENGTH == 0:
            candidate = _generate_candidate(attempt // ATTEMPTS_PER_LENGTH)
        seed = F.sha2(
            F.concat_ws("\0", "kind", "value", F.lit(attempt), F.lit(key)), 256
        )
        candidates = pending.withColumn("seed", seed).withColumn("surrogate", candidate)
        reserved = reduce(DataFrame.union, assigned, real_values).withColumn(
            "drawn", F.lit(False)
        )
        combined = (
            candidates.drop("seed")
            .withColumn("drawn", F.lit(True))
            .unionByName(reserved, allowMissingColumns=True)
        )
        results = materialize(
            combined.withColumn(
                "won", F.row_number().over(collision_window) == 1
            ).where("drawn")
        )
        assigned.append(
            results.where("won").select(*ENTITY_KEY_COLUMNS, KEY_ROWS, "surrogate")
        )
        pending = results.where("NOT won").select(*ENTITY_KEY_COLUMNS, "role", KEY_ROWS)
        if pending.count() == 0:
            return reduce(DataFrame.union, assigned)
    raise RuntimeError(
        f"some entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )


def _random_index(position: Column, num_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64("seed", position), num_choices).cast("int")


def _randomize_characters(value: Column, alphabets: dict[str, str]) -> Column:
    def replace_char(char: Column, index: Column) -> Column:
        alphabet = F.coalesce(
            *(
                F.when(char.rlike(pattern), letters)
                for pattern, letters in alphabets.items()
            )
        )
        return F.coalesce(
            F.substring(alphabet, _random_index(index, F.length(alphabet)) + 1, 1), char
        )

    return F.array_join(F.transform(F.split(value, ""), replace_char), "")


def _generate_candidate(extra_length: int) -> Column:
    """Generate a value in the entity's format from ``seed``, with ``extra_length`` more characters or name parts."""
    kind = F.col("kind")
    value = F.col("value")
    padding = F.lit("0" * extra_length)
    trailing_digits = _randomize_characters(
        F.concat(F.substr(value, F.lit(2)), padding), _DIGITS
    )
    card_payload = F.concat(
        F.left(value, F.lit(2)), F.substr(trailing_digits, F.lit(3))
    )
    card = F.concat(
        card_payload,
        F.pmod(-entities.luhn_remainder(F.concat(card_payload, F.lit("0"))), 10),
    )

    country = F.left(value, F.lit(2))
    account = _randomize_characters(F.substr(value, F.lit(5)), _CHARACTERS)
    check_digits = 98 - entities.iban_remainder(F.concat(country, F.lit("00"), account))
    iban = F.concat(country, F.format_string("%02d", check_digits), account)

    # No part of an SSN can be zero, and valid area numbers have gaps from 666 upward.
    ssn_parts = (
        1 + _random_index(F.lit(-index), max_value)
        for index, max_value in enumerate([665, 99, 9999], 1)
    )
    ssn = F.concat(
        F.format_string("%03d%02d%04d", *ssn_parts),
        _randomize_characters(padding, _DIGITS),
    )

    tld = F.substring_index(value, ".", -1)
    email_prefix = F.concat(padding, F.left(value, F.length(value) - F.length(tld)))

    def randomize_octet(octet: Column, index: Column) -> Column:
        width_index = F.length(octet) - 1
        same_width = F.get(F.lit(_OCTET_STARTS), width_index) + _random_index(
            index, F.get(F.lit(_OCTET_COUNTS), width_index)
        )
        return (_random_index(index, 256) if extra_length else same_width).cast(
            "string"
        )

    return (
        F.when(kind.isin(NAME, STREET), _generate_name(value, extra_length))
        .when(
            kind == EMAIL,
            F.concat(_randomize_characters(email_prefix, _CHARACTERS), tld),
        )
        .when(kind == CARD, card)
        .when(kind == IBAN, iban)
        .when(kind == SSN, ssn)
        .when(
            kind == IPV4,
            F.array_join(F.transform(F.split(value, r"\."), randomize_octet), "."),
        )
        .when(kind == PHONE, F.concat(F.left(value, F.lit(1)), trailing_digits))
        .when(kind == HOUSE, F.concat(_random_index(F.lit(-1), 9) + 1, trailing_digits))
        .when(kind == BIRTHDAY, _generate_birthday(value, extra_length))
        .when(
            value.rlike("^[0-9a-fA-F:]+$"),
            _randomize_characters(F.concat(value, padding), _HEX_DIGITS),
        )
        .otherwise(_randomize_characters(F.concat(value, padding), _CHARACTERS))
    )


def _generate_birthday(value: Column, widening_steps: int) -> Column:
    """Generate a date that is valid in any field order: possible months stay within 1-12 and days are capped at 28."""
    max_year_shift = MAX_AGE_SHIFT * (1 + widening_steps) ** 2

    def randomize_part(part: Column, index: Column) -> Column:
        number = part.try_cast("int")
        width = F.length(part)
        replacement = (
            F.when(
                width == 4,
                number - max_year_shift + _random_index(index, 2 * max_year_shift + 1),
            )
            .when(number > 12, 13 + _random_index(index, 16))
            .when(
                number.isNotNull(),
                1 + _random_index(index, F.when(width == 1, 9).otherwise(12)),
            )
        )
        return F.coalesce(F.lpad(replacement.cast("string"), width, "0"), part)

    return F.array_join(
        F.transform(F.regexp_extract_all(value, F.lit(r"\d+|\D"), 0), randomize_part),
        "",
    )


def _generate_name(value: Column, extra_parts: int) -> Column:
    is_feminine = (F.col("role") == FAMILY) & F.lower(value).rlike(FEMININE_ENDING)
    role = F.when(is_feminine, FEMALE_FAMILY).otherwise(F.col("role"))

    def get_name_pool(script: str) -> Column:
        pools = NAMES[script]
        return F.map_from_arrays(
            F.lit(list(pools)), F.lit([" ".join(names) for names in pools.values()])
        )[role]

    script_pools = (
        F.when(value.rlike(rf"^\p{{Is{script}}}"), get_name_pool(script))
        for script in NAMES
    )
    positions = F.sequence(F.lit(1), F.size(F.split(value, "[ -]")) + extra_parts)
    return let(
        F.split(F.coalesce(*script_pools, get_name_pool("Latin")), " "),
        lambda pool: F.array_join(
            F.transform(positions, lambda pos: pool[_random_index(pos, F.size(pool))]),
            "-",
        ),
    )


def _match_original_format(surrogate: Column, original: Column) -> Column:
    """Apply the original mention's separators or capitalization to its surrogate."""

    def stripped_length(prefix_length: Column) -> Column:
        return F.length(entities.strip_separators(F.left(original, prefix_length)))

    def replace_alphanumeric(char: Column, index: Column) -> Column:
        return F.when(
            char.rlike("[0-9A-Z]"),
            F.substring(surrogate, stripped_length(index + 1), 1),
        ).otherwise(char)

    def match_case(char: Column, index: Column) -> Column:
        return F.when(
            F.substring(original, index + 1, 1).rlike(r"\p{Lu}"), F.upper(char)
        ).otherwise(char)

    extra_suffix = F.substr(surrogate, stripped_length(F.length(original)) + 1)
    formatted_number = F.concat(
        F.array_join(F.transform(F.split(original, ""), replace_alphanumeric), ""),
        extra_suffix,
    )
    kind = F.col("kind")
    case_matched = F.when(original == F.upper(original), F.upper(surrogate)).otherwise(
        surrogate
    )
    return (
        F.when(kind.isin(IBAN, CARD, SSN, PHONE), formatted_number)
        .when(
            kind.isin(EMAIL, IPV6),
            F.array_join(F.transform(F.split(surrogate, ""), match_case), ""),
        )
        .when(
            kind == MAC,
            F.replace(case_matched, F.lit(":"), F.substring(original, 3, 1)),
        )
        .when(kind == NAME, case_matched)
        .when(
            (kind == STREET) & original.contains(" "), F.translate(surrogate, "-", " ")
        )
        .otherwise(surrogate)
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Return the text with its edits applied, or null if it has none."""

    def apply(data: Column) -> Column:
        def build_segment(edit: Column, index: Column) -> Column:
            prev_stop = F.coalesce(F.get(edits, index - 1)["stop"], F.lit(0))
            return F.concat(
                F.substring(data, prev_stop + 1, edit["start"] - prev_stop).cast(
                    "string"
                ),
                edit["surrogate"],
            )

        suffix = F.substr(data, F.element_at(edits, -1)["stop"] + 1).cast("string")
        return F.concat(F.array_join(F.transform(edits, build_segment), ""), suffix)

    return F.when(edits.isNotNull(), let(text_bytes(text), apply))
