"""Surrogates mask PII and preserve its format. All names, numbers and addresses are synthetic."""

import re
import unicodedata
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from funnelcast.errors import SettingsError
from funnelcast.llm.names import GIVEN_NAMES
from funnelcast.llm.surrogates import assign_surrogates, replace_personal_data
from funnelcast.runtime import map_concurrently, stored, working_tables
from tests.llm.samples import edge_case_documents, with_clashing_columns

TEXTS = {
    1: "Maria Schmidt wrote to Mr. John O'Neill. Later Schmidt called, and John thanked Maria.",
    2: "Dr. Schmidt met Анна Иванова, Сергей Петров and Ελένη Παπαδοπούλου.",
    3: "Mail jo.doe7@mail.example.com or JO.DOE7@MAIL.EXAMPLE.COM, not éva@example.org.",
    4: "Call +1 (202) 555-0143 or 202-555-0143; abroad +49 30 1234567, +49301234567 or 030 1234567.",
    5: "Card 4111 1111 1111 1111, again 4111111111111111!! IBAN DE89 3704 0044 0532 0130 00, id 078-05-1120.",
    6: "From 203.0.113.7 and 2001:db8::8a2e:370:7334 to 203.0.113.7.",
    7: "Version 1.2.3.4.5 of 2024-01-15 cost 1,200 at 12:30:45. The Smith Report says @home, std::vector.",
    8: " ".join(f"10.0.{number // 200}.{number % 200}" for number in range(3000)),
    9: "Mrs Zelmira, Ms Bernadette, Mr Evaristo and Mr Cornelius met Госпожа Аксинья and Господин Тимофей.",
    10: "Dr. Quillfeather and Mr. Baker saw Mrs. Ruth and Mr. Keith.",
    11: "Later Quillfeather called from Baker Street, and signed QUILLFEATHER.",
    12: "Ngozi Okafor, Wei Zhang, JOHN WEXFORD, 我和王伟在一起 and محمد علي",
    13: "At fe80::1ff:fe23:4567:890a pay FR14 2004 1010 0505 0001 3M02 606 to the baker.",
    14: "Thomas The Tank Engine. The train is blue at 1700000000000000, said the baker.",
    15: "Ask a baker, or any baker.",
}


@pytest.fixture(scope="module")
def results(documents, frame):
    docs = with_clashing_columns(
        documents([*TEXTS.items(), (3, TEXTS[3]), *edge_case_documents()])
    )
    dense_ids_df = frame(
        "kind string, value string",
        [("national_id", f"{number:02}") for number in range(70)],
    )
    scenarios = {
        "first": lambda: replace_personal_data(docs, "one key"),
        "again": lambda: replace_personal_data(
            docs.repartition(3), "one key", name="score"
        ),
        "other": lambda: replace_personal_data(
            docs.filter("doc_id < 8"), "another key"
        ),
        "empty": lambda: replace_personal_data(docs.limit(0), "one key"),
        "crowded": lambda: assign_surrogates(dense_ids_df, "one key"),
    }
    return map_concurrently(scenarios, lambda name: scenarios[name]().collect())


@pytest.fixture(scope="module")
def replaced(results):
    return {row.doc_id: row for row in results["first"]}


def extract_surrogates(row):
    return [row.text[start : start + length] for _, start, length in row.entities]


def text_shape(text):
    return re.sub(
        r"[^\W\d]",
        lambda match: "A" if match[0].isupper() else "a",
        re.sub(r"\d", "9", text),
    )


def test_names_preserve_gender_script_and_coreference(replaced):
    maria, schmidt, john, oneill, *later_mentions = extract_surrogates(replaced[1])
    assert later_mentions == [schmidt, john, maria] and not {
        maria,
        schmidt,
        john,
        oneill,
    } & set(re.findall(r"[\w']+", TEXTS[1]))
    assert (
        maria in GIVEN_NAMES["latin", "female"].split()
        and john in GIVEN_NAMES["latin", "male"].split()
    )
    assert (
        text_shape(oneill) == text_shape("O'Neill")
        and " wrote to Mr. " in replaced[1].text
    )

    doctor, anna, ivanova, sergei, petrov, eleni, greek_surname = extract_surrogates(
        replaced[2]
    )
    assert doctor == schmidt and eleni in GIVEN_NAMES["greek", "female"].split()
    assert (
        anna in GIVEN_NAMES["cyrillic", "female"].split()
        and sergei in GIVEN_NAMES["cyrillic", "male"].split()
    )
    assert (
        ivanova.endswith("ова")
        and petrov.endswith("ов")
        and greek_surname.endswith("ου")
    )
    scripts = [
        {unicodedata.name(letter).split()[0] for letter in name}
        for name in (ivanova, greek_surname)
    ]
    assert scripts == [{"CYRILLIC"}, {"GREEK"}]


def test_unlisted_names_preserve_gender_suffix(replaced):
    names = extract_surrogates(replaced[9])
    assert all(
        name.endswith(suffix)
        for name, suffix in zip(names, ["a", "ette", "o", "us", "я", "ей"], strict=True)
    )
    assert text_shape(replaced[9].text) == text_shape(TEXTS[9]) and not any(
        name in TEXTS[9] for name in names
    )


def test_replaces_names_across_documents_except_common_words(replaced):
    doctor, baker, ruth, keith = extract_surrogates(replaced[10])
    assert (
        replaced[11].text
        == f"Later {doctor} called from Baker Street, and signed {doctor.upper()}."
    )
    assert (
        baker != "Baker"
        and (ruth[-1], keith[-1]) == ("a", "o")
        and text_shape(replaced[10].text) == text_shape(TEXTS[10])
    )


def test_replaces_names_in_uppercase_and_caseless_scripts(replaced):
    def get_script_and_case(word):
        return (
            {unicodedata.name(letter).split()[0] for letter in word},
            word.istitle(),
            word.isupper(),
        )

    originals = "Ngozi Okafor Wei Zhang JOHN WEXFORD 王伟 محمد علي".split()
    for surrogate, original in zip(
        extract_surrogates(replaced[12]), originals, strict=True
    ):
        assert surrogate != original and get_script_and_case(
            surrogate
        ) == get_script_and_case(original)
    assert (
        extract_surrogates(replaced[12])[4]
        == extract_surrogates(replaced[1])[2].upper()
    )
    assert [(kind, length) for kind, _, length in replaced[13].entities] == [
        ("ipv6", 24),
        ("iban", 33),
    ]


def test_name_mapping_is_one_to_one_and_reversible(replaced):
    doc_ids, pairs = (1, 2, 9, 10, 11, 12), set()
    for doc_id in doc_ids:
        pattern, end = "", 0
        for _, start, length in replaced[doc_id].entities:
            pattern = f"{pattern}{re.escape(replaced[doc_id].text[end:start])}([^ ]+)"
            end = start + length
        originals = re.fullmatch(
            pattern + re.escape(replaced[doc_id].text[end:]), TEXTS[doc_id]
        ).groups()
        pairs.update(
            zip(
                map(str.lower, originals),
                map(str.lower, extract_surrogates(replaced[doc_id])),
            )
        )
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({surrogate for _, surrogate in pairs})
        > 20
    )


def test_remaining_working_tables_contain_no_original_pii(spark, documents):
    with working_tables(spark):
        result_df = stored(
            replace_personal_data(
                documents([(1, "Dr. Quillfeather, jo.doe7@example.com")]), "one key"
            )
        )
        working_dir = Path(urlparse(result_df.inputFiles()[0]).path).parents[1]
        contents = repr(
            [pq.read_table(path).to_pylist() for path in working_dir.iterdir()]
        ).lower()
    assert (
        "edits" in contents
        and "quillfeather" not in contents
        and "jo.doe7" not in contents
    )


def test_identifiers_preserve_format_and_variants_map_consistently(replaced):
    for doc_id in (3, 4, 5):
        assert text_shape(replaced[doc_id].text) == text_shape(TEXTS[doc_id])
        assert not any(
            surrogate in TEXTS[doc_id]
            for surrogate in extract_surrogates(replaced[doc_id])
        )
    lower_email, upper_email, other_email = extract_surrogates(replaced[3])
    assert (
        lower_email.upper() == upper_email
        and lower_email.endswith(".com")
        and other_email.endswith(".org")
    )
    phones = [re.sub(r"\D", "", phone) for phone in extract_surrogates(replaced[4])]
    assert (
        phones[0] == "1" + phones[1] and phones[2] == phones[3] == "49" + phones[4][1:]
    )
    ipv4, ipv6, repeated_ipv4 = extract_surrogates(replaced[6])
    assert ipv4 == repeated_ipv4 != "203.0.113.7" and all(
        int(octet) < 256 for octet in ipv4.split(".")
    )
    assert re.sub("[0-9a-f]", "x", ipv6) == "xxxx:xxx::xxxx:xxx:xxxx"


def test_check_digits_are_valid(replaced):
    assert [entity.kind for entity in replaced[5].entities] == [
        "card",
        "card",
        "iban",
        "national_id",
    ]
    spaced_card, card, iban, _ = (
        surrogate.replace(" ", "") for surrogate in extract_surrogates(replaced[5])
    )
    luhn_digits = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(card))
    )
    assert (
        spaced_card == card and card[0] == "4" and sum(map(int, luhn_digits)) % 10 == 0
    )
    assert (
        iban[:2] == "DE"
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def test_thousands_of_entities_in_one_document_stay_distinct(replaced):
    assert extract_surrogates(replaced[8]) == replaced[8].text.split()
    assert len(set(replaced[8].text.split()) - set(TEXTS[8].split())) == 3000


def test_surrogate_length_increases_when_value_space_is_too_small(results):
    originals, surrogates = (
        {row[name] for row in results["crowded"] if row.kind != "name"}
        for name in ("value", "surrogate")
    )
    assert (
        len(originals) == len(surrogates) == 70
        and not originals & surrogates
        and {2, 3} <= set(map(len, surrogates))
    )


def test_pii_free_and_edge_case_rows_are_unchanged(results):
    unchanged_rows = [row for row in results["first"] if not row.entities]
    assert sorted((row[:3] for row in unchanged_rows), key=repr) == sorted(
        [
            *((doc_id, TEXTS[doc_id], "web") for doc_id in (7, 14, 15)),
            *edge_case_documents(),
        ],
        key=repr,
    )
    assert {value for row in results["first"] for value in row[3:-1]} == {
        "extra"
    } and results["empty"] == []
    first, second = (row for row in results["first"] if row.doc_id == 3)
    assert first == second


def test_surrogates_are_deterministic_per_key(results, replaced, odd_docs):
    rerun = {
        row.doc_id: (row.text, row.score)
        for row in results["again"]
        if row.doc_id in TEXTS
    }
    assert rerun == {
        doc_id: (replaced[doc_id].text, replaced[doc_id].entities) for doc_id in TEXTS
    }
    assert [
        row.doc_id for row in results["other"] if row.text == replaced[row.doc_id].text
    ] == [7]
    with pytest.raises(SettingsError):
        replace_personal_data(odd_docs, "")
