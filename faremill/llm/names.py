"""Common personal names and titles, used to detect names and to generate surrogates for them."""

import re

FEMALE = "female"
MALE = "male"
GIVEN = "given"
FAMILY = "family"
FEMALE_FAMILY = "female family"

FEMALE_TITLES = "Mrs Ms Miss Frau Mme Madame Sra Señora госпожа κυρία السيدة الآنسة श्रीमती सुश्री".split()
MALE_TITLES = "Mr Herr Monsieur Sr Señor господин κύριος السيد श्री".split()
NEUTRAL_TITLES = "Dr Prof डॉ".split()
# Self-introduction phrases that precede a name, and particles that may precede a family name.
INTRODUCTIONS = [
    "my name is",
    "mein Name ist",
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "меня зовут",
]
PARTICLES = ["van der", "van", "von", "de la", "del", "de", "da", "di"]

# Suffix patterns that usually indicate the gender of Cyrillic and Greek given names.
GIVEN_ENDINGS = {FEMALE: "[аяαάηή]$", MALE: "[бвгджзйклмнпрстфхς]$"}

# For scripts with gendered family names: the feminine suffix pattern, and the masculine-to-feminine suffix mapping.
FEMININE_ENDING = "(ова|ева|ёва|ина|ская|ου|ού|η|ή|α|ά)$"
_FEMININE_FORMS = {
    "ов": "ова",
    "ев": "ева",
    "ин": "ина",
    "ος": "ου",
    "ης": "η",
    "ας": "α",
    "άς": "ά",
}

_COMMON_NAMES = {
    "Latin": {
        FEMALE: "Alice Anna Barbara Carmen Claire Elizabeth Emily Emma Hannah Isabel Jane Jennifer Julia Laura Linda "
        "Lucia Maria Marie Mary Olivia Patricia Sarah Sophie Susan",
        MALE: "Antonio Carlos Charles Daniel David George Hans James Javier John Jorge Joseph Juan Klaus Lukas "
        "Michael Miguel Paul Peter Pierre Richard Robert Thomas William",
        FAMILY: "Becker Bernard Brown Davis Dubois Fischer Garcia Johnson Jones Lopez Martinez Meyer Miller Moreau "
        "Petit Romero Sanchez Schmidt Schneider Smith Taylor Wagner Weber Wilson",
    },
    "Cyrillic": {
        FEMALE: "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        FAMILY: "Васильев Волков Иванов Кузнецов Морозов Никитин Петров Попов Смирнов Соколов",
    },
    "Greek": {
        FEMALE: "Αγγελική Βασιλική Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία",
        MALE: "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
        FAMILY: "Βλάχος Γεωργιάδης Ιωαννίδης Καραγιάννης Νικολαΐδης Παπαδάκης Παππάς Σαμαράς",
    },
    "Arabic": {
        FEMALE: "خديجة زينب سارة سلمى عائشة فاطمة ليلى مريم",
        MALE: "أحمد إبراهيم خالد طارق محمد محمود مصطفى يوسف",
        FAMILY: "الحسيني الخطيب العتيبي النجار حداد خوري درويش منصور",
    },
    "Devanagari": {
        FEMALE: "अंजलि अनीता दीपिका नेहा प्रिया मीना राधा सुनीता",
        MALE: "अजय अनिल अमित रमेश राजेश राहुल संजय सुरेश",
        FAMILY: "गुप्ता जोशी पटेल मिश्रा यादव वर्मा शर्मा सिंह",
    },
}


def _to_feminine_form(name: str) -> str:
    return re.sub(
        f"({'|'.join(_FEMININE_FORMS)})$", lambda match: _FEMININE_FORMS[match[0]], name
    )


def _build_name_pools(names_by_role: dict[str, str]) -> dict[str, list[str]]:
    pools = {role: names.split() for role, names in names_by_role.items()}
    return pools | {
        GIVEN: pools[FEMALE] + pools[MALE],
        FEMALE_FAMILY: list(map(_to_feminine_form, pools[FAMILY])),
    }


NAMES = {script: _build_name_pools(common) for script, common in _COMMON_NAMES.items()}


def get_names_by_role(role: str) -> list[str]:
    """Return the names with the given role across all scripts."""
    return [name for pools in NAMES.values() for name in pools[role]]
