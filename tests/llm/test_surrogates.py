"""Test PII pseudonymization. All people, addresses and numbers are fictitious."""

import hashlib
import hmac
import re
from itertools import product

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from batchbook.llm.personal_names import GIVEN_NAMES
from batchbook.llm.surrogates import pseudonymize
from tests.llm.corpus import (
    preserves_clashing_columns,
    get_executed_plan,
    generate_prose,
    table,
    with_clashing_columns,
    words,
)
from tests.support import collect_records, values

TEXTS = {
    "email": "Write to jo.doe7@mail.example.com, or JO.DOE7@MAIL.EXAMPLE.COM.",
    "phone": "+1 (415) 555-0100 or 415-555-0100 or +14155550100 or 415 555 0100",
    "card": "4111 1111 1111 1111 and 4111111111111111",
    "iban": "DE89 3704 0044 0532 0130 00",
    "lettered_iban": "FR14 2004 1010 0505 0001 3M02 606",
    "mac": "00:00:5E:00:53:AF or 00:00:5e:00:53:af",
    "streets": "221B Old Mill Road; 221b Old Mill Rd; Amselgasse 12; 7, rue de la Paix;"
    " calle Mayor, 5",
    "introduced": "My name is Katarzyna Nowak; ask for Nowak. Меня зовут Злата.",
    "figures": "Rows 100 415 555 0100 and 415 555 0100 7, on Wall Street; the enemy name is Red.",
    "ip": "😀 192.0.2.17, 2001:db8::7334 and 078-05-1120",
    "names": "Maria Lopez met John Lopez. Later Ms. Lopez, or MARIA, left with Dr. van O'Neil.",
    "cyrillic": "Иван Петров и Анна Петрова",
    "greek": "Ελένη Παπαδοπούλου",
    "unlisted": "Kevin Johnson wrote to Nancy Miller; JOHN SMITH; Smith, John; ask Johnson.",
    "titled": "Mrs. Nancy Miller and Mr. Chidi Okafor saw Dr. Ana Beatriz Ruiz Ortega",
    "armenian": "Dr. Արամ Պետրոսյան",
    "unspaced": "卡号4111111111111111已过期，电话415-555-0100谢谢，请发邮件到jo@example.com谢谢大家",
    "things": "San Diego Zoo opened. The Zoo is big, like one in Kuala Lumpur. An HTTP API.",
    "order": "order 1234567890123456",
    "headline": "Ask The Dr. The Answer Is No",
    "clean": "Apache License, Version 2.0, of 2004-01-31 at 12:30:45; v1.2.3.4.5 costs 1 000 000.",
    "long": generate_prose(1, 100_000) + " jo.doe7@mail.example.com",
    "empty": "",
    "null": None,
}


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.fixture(scope="module")
def found(spark):
    rows = [(None, name, text) for name, text in TEXTS.items()] * 2
    docs = with_clashing_columns(
        table(spark, rows, "doc_id long, case string, text string")
    )
    return collect_records(
        pseudonymize(docs.withColumn("report", lit(0)), "key", report="report")
    )


@pytest.fixture(scope="module")
def replaced(found):
    return {row["case"]: row["text"] for row in found}


@pytest.mark.parametrize(
    "case", ["email", "phone", "card", "iban", "ip", "mac", "streets"]
)
def test_replaces_pii_and_preserves_format(replaced, case):
    assert shape(replaced[case]) == shape(TEXTS[case])
    originals = re.findall(r"\S*[\d@]\S{6,}", TEXTS[case])
    assert replaced[case] != TEXTS[case] and not any(
        value in replaced[case] for value in originals
    )


def test_entity_variants_map_to_same_surrogate(replaced):
    lower, upper = re.findall(r"\S+@[\w.]+\w", replaced["email"])
    assert (
        lower.upper() == upper
        and replaced["long"] == generate_prose(1, 100_000) + " " + lower
    )
    assert (
        len({re.sub(r"\D", "", phone)[-10:] for phone in replaced["phone"].split("or")})
        == 1
    )
    assert len({re.sub(r"\D", "", card) for card in replaced["card"].split("and")}) == 1
    assert len(set(replaced["mac"].lower().split(" or "))) == 1


def test_surrogates_have_valid_check_digits_and_ranges(replaced):
    digits = [int(digit) for digit in replaced["card"][-16:]]
    assert (
        sum(digits[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[::2])
    ) % 10 == 0
    for iban in (replaced[case].replace(" ", "") for case in ("iban", "lettered_iban")):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
        assert "3M02606" not in iban
    _, ipv4, ipv6, *_ = replaced["ip"].replace(",", "").split()
    assert all(int(octet) < 256 for octet in ipv4.split(".")) and re.fullmatch(
        "[0-9a-f:]+", ipv6
    )


def test_names_preserve_gender_script_and_coreference(replaced):
    pattern = r"(\w+) (\w+) met (\w+) \2\. Later Ms\. \2, or (\w+), left with Dr\. van (\w'\w+)\."
    female_name, surname, male_name, upper_name, doctor_name = re.fullmatch(
        pattern, replaced["names"]
    ).groups()
    assert female_name in set(GIVEN_NAMES["Latin", "female"].split()) - {"Maria"}
    assert male_name in set(GIVEN_NAMES["Latin", "male"].split()) - {"John"}
    assert (
        upper_name == female_name.upper()
        and surname != "Lopez"
        and doctor_name != "O'Neil"
    )

    cyrillic_pattern = r"(\w+) ([А-Я][а-я]+)ов и (\w+) \2ова"
    male_name, stem, female_name = re.fullmatch(
        cyrillic_pattern, replaced["cyrillic"]
    ).groups()
    assert (
        male_name in GIVEN_NAMES["Cyrillic", "male"]
        and female_name in GIVEN_NAMES["Cyrillic", "female"]
    )
    assert stem != "Петр"
    assert re.fullmatch("[Ά-ώ]+ [Α-Ω][α-ω]+ου", replaced["greek"])


def test_detects_unknown_name_after_introduction_phrase(replaced):
    pattern = (
        r"My name is ([A-Z][a-z]+a) (\w+); ask for \2\. Меня зовут ([А-Я][а-я]+а)\."
    )
    names = re.fullmatch(pattern, replaced["introduced"]).groups()
    assert not {"Katarzyna", "Nowak", "Злата"} & set(names)


def test_detects_unlisted_names_in_all_formats(replaced):
    pattern = (
        r"(\w+) (\w+) wrote to (\w+) (\w+); ([A-Z]+) ([A-Z]+); (\w+), (\w+); ask \2\."
    )
    names = re.fullmatch(pattern, replaced["unlisted"]).groups()
    assert not set(names) & set(re.findall(r"\w+", TEXTS["unlisted"]))
    assert names[4:6] == (names[7].upper(), names[6].upper())


def test_infers_gender_from_title_and_preserves_script_and_length(replaced):
    pattern = r"Mrs\. ((\w+) \w+) and Mr\. (\w+) \w+ saw Dr\. (\w+) (\w+) (\w+) (\w+)"
    full_name, female_name, male_name, *doctor_names = re.fullmatch(
        pattern, replaced["titled"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Latin", "female"].split()
        and full_name in replaced["unlisted"]
    )
    assert male_name in GIVEN_NAMES["Latin", "male"].split()
    assert not set(doctor_names) & set(TEXTS["titled"].split())
    assert re.fullmatch(
        r"Dr\. (?!Արամ)[Ա-Ֆ][ա-ֆ]{3} (?!Պետ)[Ա-Ֆ][ա-ֆ]{8}", replaced["armenian"]
    )


def test_replaces_only_pii_in_scripts_without_spaces(replaced):
    assert shape(replaced["unspaced"]) == shape(TEXTS["unspaced"])
    card, phone, email = re.findall(r"[!-~]+", replaced["unspaced"])
    assert (
        card in replaced["card"]
        and phone in replaced["phone"]
        and email != "jo@example.com"
    )


def test_numeric_surrogates_match_python_reference(replaced):
    def generate_digits(identity: str, n_digits: int) -> str:
        digest = hmac.digest(
            hashlib.sha256(b"key").digest(), f"0:{identity}".encode(), "sha256"
        )
        seed = xxh64_intdigest(digest.hex().encode(), 42)
        hashes = [
            xxh64_intdigest(i.to_bytes(4, "little"), seed) for i in range(n_digits)
        ]
        return "".join(str(((h + 2**63) % 2**64 - 2**63) % 10) for h in hashes)

    assert replaced["ip"][-11:].replace("-", "") == generate_digits("078051120", 9)
    assert replaced["phone"][-12:].replace(" ", "") == generate_digits("4155550100", 10)
    assert replaced["card"][-16:-1] == "4" + generate_digits("4111111111111111", 14)


def test_recall_and_false_positives_on_synthetic_names(spark, as_if_large):
    person_templates = [
        "{} said so.",
        "It was written by {}.",
        "Yesterday {} left, and yesterday it rained.",
        "Then came {} and others.",
        "{} is away.",
        "Send it to {}, please.",
    ]
    non_person_templates = [
        "They live in {}.",
        "We installed the {} today.",
        "{} University opened.",
        "Big Green Trees, a book on big green trees.",
        "The {} is sold out.",
    ]
    rows = []
    for seed, template in enumerate((person_templates + non_person_templates) * 50):
        name = " ".join(f"{word}x".capitalize() for word in words(seed, 2 + seed % 3))
        text = f"{generate_prose(seed, 30)} {template.format(name)} {generate_prose(-seed, 30)}"
        rows.append((template in person_templates, name, text, text))
    docs = table(
        spark, rows, "is_person boolean, name string, before string, text string"
    )
    actual = collect_records(pseudonymize(docs, "key"))
    people, others = (
        [row for row in actual if row["is_person"] == label] for label in (True, False)
    )
    is_replaced = [
        not {*row["name"].split()} & {*re.findall(r"\w+", row["text"])}
        for row in people
    ]
    assert sum(is_replaced) == len(people) == 300
    assert all(
        row["text"].count("Yesterday") == row["before"].count("Yesterday")
        for row in people
    )
    assert sum(row["text"] == row["before"] for row in others) == len(others) == 250


def test_numbers_preserve_width_when_value_space_is_exhausted(spark):
    addresses = [".".join(octets) for octets in product("12345", *["123456789"] * 3)]
    result = pseudonymize(table(spark, enumerate(addresses)), "key")
    surrogates = [text for _, text in values(result, "doc_id", "text")]
    assert len(set(surrogates)) == len(addresses) and set(map(shape, surrogates)) == {
        "9.9.9.9"
    }
    assert all(old != new for old, new in zip(addresses, surrogates))


def test_addresses_preserve_only_street_type(replaced):
    pattern = r"([1-9].+) Road; (.+) Rd; (\w+)gasse [1-9]\d; [1-9], rue de la (\w+); calle (\w+), \d"
    full_form, short_form, *names = re.fullmatch(pattern, replaced["streets"]).groups()
    assert full_form.lower() == short_form.lower() and "Mill" not in full_form
    assert not {"Amsel", "Paix", "Mayor"} & set(names)


def test_edge_cases(spark, found, replaced):
    unchanged = ("things", "order", "headline", "figures", "clean", "empty", "null")
    assert all(replaced[case] == TEXTS[case] for case in unchanged)
    assert len(found) == 2 * len(TEXTS)
    assert all(row["text"] == replaced[row["case"]] for row in found)
    kinds = {row["case"]: [entity["kind"] for entity in row["report"]] for row in found}
    assert kinds["ip"] == ["ipv4", "ipv6", "social_security"] and kinds["null"] == []
    assert preserves_clashing_columns(found)
    assert pseudonymize(table(spark, []), "key").collect() == []


def test_surrogates_do_not_collide_in_small_value_space(
    spark, as_if_large, written_plans, replaced
):
    addresses = [
        ".".join(octets) for octets in product("123", "1234567", "12345", "12")
    ]
    surnames = [
        f"Mr. {consonant}{vowel}" for consonant in "BCDFGHKLMNPRST" for vowel in "aeiou"
    ]
    texts = [*addresses, *surnames, TEXTS["iban"]]
    result = pseudonymize(table(spark, enumerate(texts)), "another key")
    surrogates = [text for _, text in values(result, "doc_id", "text")]
    assert len(set(surrogates) - set(texts)) == len(texts)
    assert surrogates[-1] != replaced["iban"]
    assert not re.search(
        "Python|Arrow|Pandas", " ".join([*written_plans, get_executed_plan(result)])
    )
