"""Detects personally identifiable information (PII) in text using only built-in Spark SQL functions."""

from collections.abc import Iterable
from itertools import filterfalse

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faremill.llm.frames import let
from faremill.llm.names import (
    FAMILY,
    FEMALE,
    FEMALE_TITLES,
    GIVEN,
    GIVEN_ENDINGS,
    INTRODUCTIONS,
    MALE,
    MALE_TITLES,
    NEUTRAL_TITLES,
    PARTICLES,
    get_names_by_role,
)
from faremill.llm.text import text_or_empty

EMAIL, SECRET, IBAN, CARD, SSN, IPV4, IPV6, PHONE, NAME = (
    "email secret iban card ssn ipv4 ipv6 phone name".split()
)
MAC, BIRTHDAY, STREET, HOUSE = "mac birthday street house".split()
# In order of precedence, for resolving conflicting roles across mentions of the same name.
NAME_ROLES = [FEMALE, MALE, FAMILY, GIVEN]

# Letters and vowel signs of Arabic and Devanagari, which separate words with spaces but have no letter case.
_CASELESS = r"\x{0621}-\x{065F}\x{066E}-\x{06D3}\x{0900}-\x{0963}"
_ALPHANUMERIC = rf"\p{{LC}}\p{{Nd}}{_CASELESS}"
_DOMAIN = rf"(?:[{_ALPHANUMERIC}-]{{1,63}}+\.){{1,8}}\p{{LC}}{{2,}}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_GROUP = "[0-9A-Fa-f]{1,4}"
_CAPITALISED = r"(?:Mc|Mac|O')?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
_HEX_BYTE = "[0-9A-Fa-f]{2}"
_YEAR = r"(?:19|20)\d\d"
_HOUSE = r"[1-9]\d{0,4}+(?![.:/-]\d)"
_STREET = rf"{_CAPITALISED}(?: {_CAPITALISED}){{0,2}}"
_NEVER_MATCH = "(?!)"
_DELIMITER = "\0"


def _build_title_pattern(titles: list[str]) -> str:
    return rf"(?:{'|'.join(titles)})\.? "


def _build_alternation(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns)})"


_TITLE = _build_title_pattern(FEMALE_TITLES + MALE_TITLES + NEUTRAL_TITLES)
_DEGREES = f"(?:{_build_title_pattern(NEUTRAL_TITLES)}){{0,2}}"
_INTRODUCTION = _build_alternation(
    f"[{phrase[0]}{phrase[0].upper()}]{phrase[1:]} " for phrase in INTRODUCTIONS
)
_PARTICLE = f"(?:{_build_alternation(PARTICLES)} )?"
_ANY_NAME = f"(?!{_TITLE})(?:{_CAPITALISED}|[{_CASELESS}]++)"
_COMMON_GIVEN = (
    rf"(?=[\p{{Lu}}{_CASELESS}]){_build_alternation(get_names_by_role(GIVEN))}"
)
# In caseless scripts, a family name must be a known common name or have the Arabic form "al-...-i".
_FAMILY_NAME = _build_alternation(
    [
        _CAPITALISED,
        f"ال[{_CASELESS}]+ي",
        *filterfalse(str.istitle, get_names_by_role(FAMILY)),
    ]
)


def _build_full_name_pattern(
    prefix: str, role: str, given_pattern: str
) -> list[tuple[str | None, str]]:
    middle_name = [(None, " ?"), (GIVEN, f"(?:(?<= ){_COMMON_GIVEN})?")]
    return [
        (None, prefix),
        (role, given_pattern),
        *middle_name,
        (None, rf" (?:\p{{Lu}}\. )?{_PARTICLE}"),
        (FAMILY, _FAMILY_NAME),
    ]


# Each rule is a sequence of (label, regex) pairs. The first matching rule wins. Unlabelled parts match context.
_ENTITY_PATTERNS = [
    [(EMAIL, rf"[{_ALPHANUMERIC}][{_ALPHANUMERIC}._%+-]{{0,63}}+@{_DOMAIN}")],
    [
        (None, r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""),
        (SECRET, r"(?=[A-Za-z_+/-]*+\d)[A-Za-z0-9_+/-]{6,}+(?:\.[\w-]{8,}+){0,4}+"),
    ],
    [(None, "AKIA|ASIA"), (SECRET, "[A-Z0-9]{16}")],
    [(None, "gh[pousr]_|sk_live_|xox[abp]-"), (SECRET, "[A-Za-z0-9-]{20,}+")],
    [(None, "eyJ"), (SECRET, r"[\w-]{8,}+(?:\.[\w-]{8,}+){2}")],
    [(IBAN, r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?")],
    [(CARD, r"[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5}")],
    [(SSN, r"\d{3}-\d{2}-\d{4}")],
    [(IPV4, rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)")],
    [
        (
            IPV6,
            rf"{_HEX_GROUP}(?:(?::{_HEX_GROUP}){{7}}|(?::{_HEX_GROUP}){{1,5}}:(?::{_HEX_GROUP}){{1,5}})",
        )
    ],
    [(None, r"(?:\+1[ .-]?)?"), (PHONE, r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}")],
    [
        (None, r"\+(?:\d{1,3}[ -]|[17]|\d{2})"),
        (PHONE, r"(?:\(\d{1,4}\) ?)?\d(?:[ -]?\d){5,11}(?!\.\d)"),
    ],
    [
        (None, r"(?i:t[eé]l(?:[eé](?:fono?|phone))?|phone|fax|mobile?)\.?:? \(?0"),
        (PHONE, r"[1-9](?:\d{0,4}\))?(?:[ ./-]?\d){5,10}"),
    ],
    [(MAC, rf"{_HEX_BYTE}(?:(?::{_HEX_BYTE}){{5}}|(?:-{_HEX_BYTE}){{5}})")],
    [
        (
            None,
            "(?i:born(?: on)?|date of birth|dob|geboren am|née? le|nacid[oa] el):? ",
        ),
        (BIRTHDAY, rf"{_YEAR}-\d\d-\d\d|\d\d?[./-]\d\d?[./-]{_YEAR}"),
    ],
    [
        (HOUSE, _HOUSE),
        (None, "[A-Za-z]? "),
        (STREET, _STREET),
        (None, " (?:Street|St|Avenue|Ave|Road|Rd|Lane|Blvd)"),
    ],
    [
        (HOUSE, _HOUSE),
        (None, ",? (?:rue|avenue|boulevard) (?:de la |des? |du )?"),
        (STREET, _STREET),
    ],
    [
        (None, "(?:Calle|Avenida) (?:de la |del? )?"),
        (STREET, _STREET),
        (None, ",? "),
        (HOUSE, _HOUSE),
    ],
    [
        (STREET, r"\p{Lu}\p{Ll}+"),
        (None, r"(?:s|[ -]S)tr(?:aße|asse|\.) "),
        (HOUSE, _HOUSE),
        (None, "[a-z]?"),
    ],
    _build_full_name_pattern(
        _build_title_pattern(FEMALE_TITLES) + _DEGREES, FEMALE, _ANY_NAME
    ),
    _build_full_name_pattern(
        _build_title_pattern(MALE_TITLES) + _DEGREES, MALE, _ANY_NAME
    ),
    _build_full_name_pattern(
        f"{_build_title_pattern(NEUTRAL_TITLES)}{_DEGREES}|{_INTRODUCTION}",
        GIVEN,
        _ANY_NAME,
    ),
    _build_full_name_pattern("", GIVEN, _COMMON_GIVEN),
    [
        (None, f"{_INTRODUCTION}|{_TITLE}(?=[{_CASELESS}])(?={_COMMON_GIVEN})"),
        (GIVEN, _ANY_NAME),
    ],
    [
        (None, rf"(?:{_TITLE}){{1,3}}(?:\p{{Lu}}\. ){{0,2}}{_PARTICLE}"),
        (FAMILY, _ANY_NAME),
    ],
]
# Each match yields one segment for the preceding text, one per pattern, and one for a repeated name.
_LABELS = [None, *(label for rule in _ENTITY_PATTERNS for label, _ in rule), NAME]


def document_key() -> Column:
    """Return a null-safe composite key of ``doc_id`` and a text hash, which distinguishes texts that share an id."""
    return F.struct("doc_id", F.xxhash64("text").alias("checksum"))


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return a row per mention: ``document``, byte offsets ``start`` and ``stop``, ``written``, ``kind``, ``value``.

    ``value`` is the normalized form shared by all spellings of an entity. Cards and IBANs must have valid check
    digits. Names are detected from a title, an introduction or a common given name, in Latin, Cyrillic, Greek,
    Arabic or Devanagari script. Each name part is then also matched on its own throughout the document, including
    in uppercase. ``role`` is the gender or type of name part inferred from the mention. Streets require a house
    number. Dates of birth and phone numbers with a leading zero require a preceding context keyword.
    """
    label, raw_text = F.col("label"), F.col("written")
    segments = docs.select(
        document_key().alias("document"),
        F.posexplode(_split_on_entities()).alias("number", "written"),
    )
    labelled_segments = segments.where(raw_text != "").withColumn(
        "label", _get_label(F.col("number"))
    )
    labelled_segments = labelled_segments.withColumns(
        {
            "bytes": F.octet_length(raw_text),
            "written": F.when(label.isNotNull(), raw_text),
        }
    )
    end_offset = (
        F.sum("bytes")
        .over(Window.partitionBy("document").orderBy("number"))
        .cast("int")
    )
    entity_spans = (
        labelled_segments.repartition("document")
        .distinct()
        .withColumn("stop", end_offset)
        .where(label.isNotNull())
    )

    kind, value = F.col("kind"), F.col("value")
    normalized = (
        F.when(label.isin(IBAN, CARD, SSN, PHONE), strip_separators(raw_text))
        .when(label.isin(EMAIL, IPV6), F.lower(raw_text))
        .when(label == MAC, F.lower(F.translate(raw_text, "-", ":")))
        .when(label.isin(NAME, *NAME_ROLES), F.upper(raw_text))
        .otherwise(raw_text)
    )
    mentions = entity_spans.select(
        "document",
        (F.col("stop") - F.col("bytes")).alias("start"),
        "stop",
        raw_text,
        F.when(label.isin(NAME_ROLES), NAME).otherwise(label).alias("kind"),
        normalized.alias("value"),
        F.when(label == GIVEN, _infer_gender(raw_text))
        .when(label.isin(NAME_ROLES), label)
        .alias("role"),
    )
    is_valid = F.when(kind == CARD, luhn_remainder(value) == 0).when(
        kind == IBAN, iban_remainder(value) == 1
    )
    return mentions.where(is_valid.otherwise(True))


def strip_separators(text: Column) -> Column:
    """Remove all characters except ASCII digits and uppercase letters."""
    return F.regexp_replace(text, "[^0-9A-Z]", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def iban_remainder(iban: Column) -> Column:
    """Return the ISO 7064 remainder modulo 97, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    return F.aggregate(
        F.split(F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4))), ""),
        F.lit(0),
        update_remainder,
    )


def _infer_gender(given_name: Column) -> Column:
    """Infer a given name's gender from the name lists, then from its suffix, falling back to ``GIVEN``."""
    by_lookup = (
        F.when(given_name.isin(get_names_by_role(gender)), gender)
        for gender in (FEMALE, MALE)
    )
    by_suffix = (
        F.when(given_name.rlike(suffix), gender)
        for gender, suffix in GIVEN_ENDINGS.items()
    )
    return F.coalesce(*by_lookup, *by_suffix, F.lit(GIVEN))


def _get_label(segment_index: Column) -> Column:
    return F.get(F.lit(_LABELS), segment_index % len(_LABELS))


def _split_on_entities() -> Column:
    """Split the text at entity boundaries. If names are found, run a second pass to match their other mentions."""

    def split_text(names_pattern: Column) -> Column:
        rules_pattern = "|".join(
            "".join(f"({pattern})" for _, pattern in rule) for rule in _ENTITY_PATTERNS
        )
        pattern = F.concat(
            F.lit(f"(?<![{_ALPHANUMERIC}])(?:{rules_pattern}|("),
            names_pattern,
            F.lit(f"))(?![{_ALPHANUMERIC}])"),
        )
        replacement = (
            "".join(f"{_DELIMITER}${group}" for group in range(1, len(_LABELS)))
            + _DELIMITER
        )
        text = F.replace(text_or_empty(), F.lit(_DELIMITER), F.lit("\n"))
        return F.split(F.regexp_replace(text, pattern, F.lit(replacement)), _DELIMITER)

    def split_on_repeated_names(segments: Column) -> Column:
        names = F.filter(
            segments,
            lambda segment, index: (segment != "") & _get_label(index).isin(NAME_ROLES),
        )
        name_variants = F.array_union(
            names, F.transform(names, lambda name: F.upper(name))
        )
        longest_match_pattern = F.array_join(
            F.sort_array(name_variants, asc=False), "|"
        )
        return F.when(F.size(names) > 0, split_text(longest_match_pattern)).otherwise(
            segments
        )

    return let(split_text(F.lit(_NEVER_MATCH)), split_on_repeated_names)
