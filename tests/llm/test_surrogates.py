import ipaddress
import re
from datetime import date, datetime

import pytest

from faremill.llm.entities import find_mentions
from faremill.llm.names import FAMILY, FEMALE, FEMALE_FAMILY, MALE, NAMES
from faremill.llm.surrogates import pseudonymize
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text

# All people, addresses, numbers, credentials and keys in this file are synthetic test data.
TEST_KEY = "test key"
PII_SAMPLES = {
    "Jo.Doe7@mail.example.com": "email",
    "иван@пример.рф": "email",
    "(212) 555-0171": "phone",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "078-05-1120": "ssn",
    "192.0.2.44": "ipv4",
    "2001:db8:85a3::8a2e:370:7334": "ipv6",
    "00-1B-44-11-3A-B7": "mac",
}
NON_PII_TEXT = "In 2015-03-08 at 12:30:45, version 1.2.3.4.5 of 999.1.1.1 cost 4111111111111112. The token: none. Anna ran."


def pseudonymize_texts(spark, texts, key=TEST_KEY):
    return [
        row.text
        for row in pseudonymize(make_documents_df(spark, enumerate(texts)), key)
        .orderBy("doc_id")
        .collect()
    ]


def get_format_pattern(text):
    for pattern, placeholder in [
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[а-я]", "я"),
        (r"\d", "9"),
    ]:
        text = re.sub(pattern, placeholder, text)
    return text


@pytest.fixture(scope="module")
def surrogates(spark):
    texts = pseudonymize_texts(spark, [f"é\0 <{mention}>." for mention in PII_SAMPLES])
    return {
        mention: re.fullmatch("é\0 <(.*)>[.]", text)[1]
        for mention, text in zip(PII_SAMPLES, texts)
    }


def test_find_mentions_returns_entity_kind_and_byte_offsets(spark):
    text = " ü, ".join([NON_PII_TEXT, *PII_SAMPLES])
    mentions = find_mentions(make_documents_df(spark, [(1, text)])).collect()
    assert {
        text.encode()[row.start : row.stop].decode(): row.kind for row in mentions
    } == PII_SAMPLES


def test_surrogates_preserve_kind_format_and_valid_check_digits(spark, surrogates):
    assert all(
        new != old and get_format_pattern(new) == get_format_pattern(old)
        for old, new in surrogates.items()
    )
    mentions = find_mentions(
        make_documents_df(spark, enumerate(surrogates.values()))
    ).collect()
    assert {row.written: row.kind for row in mentions} == {
        surrogates[old]: kind for old, kind in PII_SAMPLES.items()
    }


def test_surrogates_are_deterministic_per_key(spark, surrogates):
    assert (
        pseudonymize_texts(spark, ["192.0.2.44"])
        == [surrogates["192.0.2.44"]]
        != pseudonymize_texts(spark, ["192.0.2.44"], "other")
    )


def test_entity_variants_get_consistent_surrogates_across_documents(spark):
    texts = ["+1 (212) 555-0171", "212.555.0171", "jo@example.com", "JO@EXAMPLE.COM"]
    texts += ['token = "0123abcd"', "+49 30 901820"]
    full_phone, dotted_phone, lower_email, upper_email, secret, intl_phone = (
        pseudonymize_texts(spark, texts)
    )
    assert full_phone == "+1 ({}) {}-{}".format(*dotted_phone.split(".")) != texts[0]
    assert lower_email.upper() == upper_email != texts[3]
    assert re.fullmatch(r'token = "\d{4}[a-f]{4}"', secret) and secret != texts[4]
    assert re.fullmatch(r"\+49 3\d \d{6}", intl_phone) and intl_phone != texts[5]


def test_names_preserve_gender_script_and_coreference(spark):
    texts = [
        "Anna Okafor met Mr. Tunde Okafor. Anna left, and Dr. Okafor stayed.",
        "Ольга Белова, Γιώργος Ρήγας",
    ]
    latin_text, non_latin_text = pseudonymize_texts(spark, texts)
    female_name, surname, male_name = re.fullmatch(
        r"(\w+) (\w+) met Mr\. (\w+) \2\. \1 left, and Dr\. \2 stayed\.", latin_text
    ).groups()
    assert female_name != "Anna"
    roles = [("Latin", FEMALE), ("Latin", FAMILY), ("Latin", MALE)]
    roles += [
        ("Cyrillic", FEMALE),
        ("Cyrillic", FEMALE_FAMILY),
        ("Greek", MALE),
        ("Greek", FAMILY),
    ]
    names = [female_name, surname, male_name, *re.findall(r"\w+", non_latin_text)]
    assert all(
        name in NAMES[script][role]
        for name, (script, role) in zip(names, roles, strict=True)
    )


def test_names_with_titles_introductions_or_middle_names_are_fully_replaced(spark):
    cases = {
        "Prof. Dr. Anna Okafor": (
            r"Prof\. Dr\. (\S+) (\S+)",
            "Latin",
            [FEMALE, FAMILY],
        ),
        "Herr Dr Tunde von Okafor": (
            r"Herr Dr (\S+) von (\S+)",
            "Latin",
            [MALE, FAMILY],
        ),
        "Anna Maria Okafor": (r"(\S+) (\S+) (\S+)", "Latin", [FEMALE, FEMALE, FAMILY]),
        "My name is Dr. T. Okafor": (r"My name is Dr\. T\. (\S+)", "Latin", [FAMILY]),
        "ich heiße Klaus und": (r"ich heiße (\S+) und", "Latin", [MALE]),
        "Меня зовут Зоя Белова": (
            r"Меня зовут (\S+) (\S+)",
            "Cyrillic",
            [FEMALE, FEMALE_FAMILY],
        ),
        "قالت السيدة هدى الزهراني ذلك": (
            r"قالت السيدة (\S+) (\S+) ذلك",
            "Arabic",
            [FEMALE, FAMILY],
        ),
        "السيد أحمد هنا": (r"السيد (\S+) هنا", "Arabic", [MALE]),
        "राहुल शर्मा आए। श्री शर्मा गए।": (
            r"(\S+) (\S+) आए। श्री \2 गए।",
            "Devanagari",
            [MALE, FAMILY],
        ),
    }
    for (before, (pattern, script, roles)), after in zip(
        cases.items(), pseudonymize_texts(spark, cases), strict=True
    ):
        names = zip(re.fullmatch(pattern, after).groups(), roles, strict=True)
        assert all(
            name in NAMES[script][role] and name not in before.split()
            for name, role in names
        ), after


def test_pseudonymizes_national_phone_numbers_and_jwts(spark):
    jwt_parts = ["eyJmade1upheader", "made2uppayload", "made3upsignature"]
    texts = [
        "+49 30 901820",
        "Tel. (030) 901820",
        "lot 030 901820",
        f"Bearer {'.'.join(jwt_parts)}",
    ]
    intl_phone, national_phone, lot_number, *tokens = pseudonymize_texts(
        spark, [*texts, f"token={'.'.join(jwt_parts)}"]
    )
    assert (
        national_phone == "Tel. (0{}) {}".format(*intl_phone.split()[1:]) != texts[1]
        and lot_number == texts[2]
    )
    assert all(
        token.count(".") == 2 and not any(part in token for part in jwt_parts)
        for token in tokens
    )


def test_social_security_numbers_stay_valid(spark):
    (text,) = pseudonymize_texts(
        spark, [" ".join(f"078-05-{serial}" for serial in range(1000, 1300))]
    )
    assert (
        len(set(re.findall(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", text)))
        == 300
    )


def test_uppercase_name_maps_to_same_surrogate(spark):
    (text,) = pseudonymize_texts(spark, ["OKAFOR AND WEISS: Mr. Okafor met Frau Weiß."])
    surname_a, surname_b = re.fullmatch(
        r".*: Mr\. (\w+) met Frau (\w+)\.", text
    ).groups()
    assert text.startswith(f"{surname_a.upper()} AND {surname_b.upper()}:") and {
        surname_a,
        surname_b,
    } <= set(NAMES["Latin"][FAMILY])


def test_addresses_birth_dates_and_tokens_preserve_format(spark):
    expected_patterns = {
        "at 221B Baker Street, or 221 Baker St.": r"at (?!221)([1-9]\d\d)B (?!Baker)(\w+) Street, or \1 \2 St\.",
        "12, rue Victor Hugo": r"(?!12)[1-9]\d, rue (?!Victor)\w+ \w+",
        "Calle Mayor, 5": r"Calle (?!Mayor)\w+, [1-46-9]",
        "Lindenstraße 7a": r"(?!Linden)[A-Z]\w+straße [1-689]a",
        f"ghp_{'x7' * 18}": r"ghp_(?!x7x7x7)([a-z]\d){18}",
        "Baker Street was built on 1984-02-29.": r"Baker Street was built on 1984-02-29\.",
    }
    *texts, dates = pseudonymize_texts(
        spark, [*expected_patterns, "born on 1984-02-29, DOB: 31.1.1990"]
    )
    assert all(map(re.fullmatch, expected_patterns.values(), texts)), texts
    iso_date, dotted_date = re.fullmatch(
        r"born on (\S+), DOB: (\d\d\.\d\.\d{4})", dates
    ).groups()
    assert (
        iso_date != "1984-02-29" and abs(date.fromisoformat(iso_date).year - 1984) <= 2
    )
    assert (
        dotted_date != "31.1.1990"
        and abs(datetime.strptime(dotted_date, "%d.%m.%Y").year - 1990) <= 2
    )


def test_card_surrogate_preserves_network_prefix(surrogates):
    assert surrogates["378282246310005"].startswith("37")


def test_surrogates_do_not_collide_when_value_space_is_small(spark):
    addresses = [
        f"{a}.{b}.{c}.1"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    female_names = NAMES["Greek"][FEMALE]
    *new_addresses, names_text = pseudonymize_texts(
        spark, [*addresses, ", ".join(f"{name} Ρήγα" for name in female_names)]
    )
    assert len(
        {ipaddress.ip_address(address) for address in addresses + new_addresses}
    ) == 2 * len(addresses)
    assert len(
        {name.split()[0] for name in names_text.split(", ")} | set(female_names)
    ) == 2 * len(female_names)


def test_non_pii_rows_and_other_columns_are_unchanged(spark, surrogates):
    long_text = generate_text(0, 30_000)
    rows = [
        (1, NON_PII_TEXT),
        *EDGE_CASE_ROWS,
        *[(None, f"{long_text} 192.0.2.44")] * 2,
    ]
    expected_df = make_documents_df(
        spark, [*rows[:-2], *[(None, f"{long_text} {surrogates['192.0.2.44']}")] * 2]
    )
    result_df = pseudonymize(make_documents_df(spark, rows), TEST_KEY)
    assert sorted(map(str, result_df.collect())) == sorted(
        map(str, expected_df.collect())
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        pseudonymize(make_documents_df(spark, []), TEST_KEY, count_as="n")
        .select("n")
        .count()
        == 0
    )
