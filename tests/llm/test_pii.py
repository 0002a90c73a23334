"""Tests for PII replacement. All names, addresses, numbers and credentials are synthetic."""

import ipaddress
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    expected_texts_by_id,
    frame,
    get_executed_plan,
)
from wagemart.llm.pii import assign_surrogates, replace_personal_data
from wagemart.llm.pii_names import GIVEN_NAMES
from wagemart.llm.pii_surrogates import NAME_ENDINGS

EXPECTED_PII_FORMATS = {
    "ann.lee7@mail3.example.com": (
        "email",
        r"[a-z]{3}\.[a-z]{3}\d@[a-z]{4}\d\.[a-z]{7}\.com",
    ),
    "почта@пример.рф": ("email", r"[а-я]{5}@[а-я]{6}\.рф"),
    "+1 (202) 555-0143": ("phone", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    "+44 20 7946 0958": ("phone", r"\+44 \d\d \d{4} \d{4}"),
    "4111 1111 1111 1111": ("card", r"4\d{3}( \d{4}){3}"),
    "000-12-3456": ("national_id", r"\d{3}-\d\d-\d{4}"),
    "192.0.2.17": ("ipv4", r"\d{3}\.\d\.\d\.\d\d"),
    "2001:db8::8a2e:370": ("ipv6", r"\w{4}:\w{3}::\w{4}:\w{3}"),
    "DE00 1234 5678 9012 3456 78": ("iban", r"DE\d\d( \d{4}){4} \d\d"),
    'token = "00ff00ff00ff"': ("secret", r'token = "[0-9a-f]{12}"'),
    "password=Made-up9": ("secret", r"password=[A-Z][a-z]{3}-[a-z]{2}\d"),
    "4821 Old Quarry Lane": ("street", r"[1-9]\d{3} [A-Z][a-z]+ Lane"),
}
TEXTS_WITH_NAMES = {
    100: "Mary Quill wrote to John Quill and Dr. Oake. Later Ms. Quill left, and Mary met Oake.",
    101: "Иван Петров и Анна Петрова, Νίκος Παππάς",
    102: "202-555-0143 or ANN.LEE7@MAIL3.EXAMPLE.COM!! or 4111111111111111",
    103: "Version 1.2.3.4.5 of 2024-01-15 cost 3.1415926535897932; the secret: patience. Quill.",
    104: "Mr. Zebulon Thrale and Mrs. Ingrith van Oxel met Mary Brunhild Pell. Zebulon left.",
    105: "My name is Ingrith. Best regards,\nOdalina K. Thrale",
    106: "From: Zebulon Wick <zw@example.org>",
    107: "госпожа Валентина Ершова и господин Валентин Ершов",
    108: 'pwd: "madeup",2 and 000-12-3456',
}


@pytest.fixture(scope="module")
def rewritten(spark):
    rows = [(i, f"<{entity}>, ok") for i, entity in enumerate(EXPECTED_PII_FORMATS)]
    result = replace_personal_data(
        frame(spark, [*rows, *TEXTS_WITH_NAMES.items(), *EDGE_CASE_ROWS]), "test key"
    )
    assert not re.search("Python|Arrow", get_executed_plan(result))
    return {row.doc_id: row for row in result.collect()}


@pytest.fixture(scope="module")
def surrogates(rewritten):
    return {
        entity: rewritten[i].text[1:-5] for i, entity in enumerate(EXPECTED_PII_FORMATS)
    }


def test_surrogates_preserve_kind_script_and_format(rewritten):
    for i, (entity, (kind, pattern)) in enumerate(EXPECTED_PII_FORMATS.items()):
        assert (rewritten[i].kinds, rewritten[i].n_replaced) == ([kind], 1)
        assert re.fullmatch(f"<{pattern}>, ok", rewritten[i].text)
        assert entity not in rewritten[i].text


def test_surrogates_are_valid(surrogates):
    card = surrogates["4111 1111 1111 1111"].replace(" ", "")
    assert (
        sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(card[::-1]))
        % 10
        == 0
    )
    iban = surrogates["DE00 1234 5678 9012 3456 78"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.ip_address(surrogates["192.0.2.17"]).version == 4
    assert ipaddress.ip_address(surrogates["2001:db8::8a2e:370"]).version == 6


def test_entity_gets_same_surrogate_regardless_of_formatting(rewritten, surrogates):
    phone, email, card = rewritten[102].text.replace("!!", "").split(" or ")
    assert "+1 ({}) {}-{}".format(*phone.split("-")) == surrogates["+1 (202) 555-0143"]
    assert email == surrogates["ann.lee7@mail3.example.com"].upper()
    assert card == surrogates["4111 1111 1111 1111"].replace(" ", "")


def test_names_preserve_gender_script_and_coreference(rewritten):
    pattern = r"(\w+) (\w+) wrote to (\w+) \2 and Dr. (\w+). Later Ms. \2 left, and \1 met \4."
    female_name, surname, male_name, doctor_surname = re.fullmatch(
        pattern, rewritten[100].text
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Latin", "female"]
        and male_name in GIVEN_NAMES["Latin", "male"]
    )
    assert (
        len(
            {
                female_name,
                surname,
                male_name,
                doctor_surname,
                "Mary",
                "John",
                "Quill",
                "Oake",
            }
        )
        == 8
    )

    pattern = r"(\w+) ([А-Я][а-я]+) и (\w+) \2а, (\w+) [Α-Ω][α-ω]+"
    male_name, surname, female_name, greek_name = re.fullmatch(
        pattern, rewritten[101].text
    ).groups()
    assert (
        male_name in GIVEN_NAMES["Cyrillic", "male"]
        and female_name in GIVEN_NAMES["Cyrillic", "female"]
    )
    assert greek_name in GIVEN_NAMES["Greek", "male"] and surname != "Петров"


def is_made_up(name, kind, script="Latin"):
    return name.istitle() and name.endswith(tuple(NAME_ENDINGS[script][kind].split()))


def test_unlisted_names_are_replaced_fully_and_consistently_across_documents(rewritten):
    pattern = r"Mr. (\w+) (\w+) and Mrs. (\w+) van (\w+) met \w+ (\w+) (\w+). \1 left."
    male_name, surname, female_name, *other_names = re.fullmatch(
        pattern, rewritten[104].text
    ).groups()
    kinds = ["male_name", "surname", "female_name", "surname", "female_name", "surname"]
    assert all(map(is_made_up, [male_name, surname, female_name, *other_names], kinds))
    assert len({male_name, surname, female_name, *other_names}) == 6

    letter_pattern = rf"My name is {female_name}. Best regards,\n(\w+) K. {surname}"
    sender_name = re.fullmatch(letter_pattern, rewritten[105].text)[1]
    assert is_made_up(sender_name, "female_name") and sender_name != "Odalina"
    assert is_made_up(
        re.fullmatch(rf"From: {male_name} (\w+) <\S+>", rewritten[106].text)[1],
        "surname",
    )


def test_gendered_name_forms_share_surname_but_not_given_name(rewritten):
    pattern = r"госпожа (\w+) (\w+)а и господин (\w+) \2"
    names = re.fullmatch(pattern, rewritten[107].text).groups()
    for name, kind in zip(names, ["female_name", "surname", "male_name"]):
        assert is_made_up(name, kind, "Cyrillic")


def test_surrogates_do_not_collide_with_real_values_or_across_kinds(spark):
    rows = [
        (["phone", "national_id"][number % 2], f"{number:02}") for number in range(20)
    ]
    entities = spark.createDataFrame(rows, "kind string, value string")
    surrogate_values = {
        row.surrogate for row in assign_surrogates(entities, "test key").collect()
    }
    assert len(surrogate_values - {value for _, value in rows}) == len(rows)


def test_secret_detected_by_context_is_replaced_in_place(rewritten, surrogates):
    secret, rest = rewritten[108].text.split(",")
    assert len(secret) == 13 and "madeup" not in secret
    assert rest == f"2 and {surrogates['000-12-3456']}"


def test_texts_without_pii_are_unchanged(rewritten):
    for doc_id, text in {
        103: TEXTS_WITH_NAMES[103],
        **expected_texts_by_id(EDGE_CASE_ROWS),
    }.items():
        assert rewritten[doc_id][1:] == (text, 0, [])


def test_surrogates_remain_unique_when_value_space_is_exhausted(spark):
    values = [f"{number:02}" for number in range(60)]
    phones = [("phone", value) for value in values]
    entities = spark.createDataFrame(phones, "kind string, value string")
    result = assign_surrogates(entities, "test key").collect()
    assert sorted(row.value for row in result) == values
    assert len({row.surrogate for row in result} - set(values)) == len(values)


def test_surrogate_is_determined_by_key(spark, surrogates):
    def pseudonymize(key):
        return (
            replace_personal_data(frame(spark, [(1, "000-12-3456")]), key).first().text
        )

    assert pseudonymize("test key") == surrogates["000-12-3456"] != pseudonymize(None)


def test_empty_table(spark):
    assert replace_personal_data(frame(spark, [])).collect() == []
