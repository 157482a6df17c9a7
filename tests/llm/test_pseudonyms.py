import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, expr, lit

from shelfspark.llm import feistel, jobs, pseudonyms
from shelfspark.session import session_settings
from tests.llm.corpus import (
    assert_rows_equal_unordered,
    documents,
    edge_case_documents,
    edge_case_rows,
    physical_plan,
    generate_prose,
)
from tests.support import read_rows

# The key and all PII in this module are synthetic test data.
SECRET_KEY = "made-up key"
PII_VALUES = {
    "email": ["jo.doe+7@mail.example.com", "Änne_ß@example.org"],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
        "NO9486011117947",
    ],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "account": ["4111111111111112"],
    "ip": ["192.0.2.44", "10.255.100.9"],
    "date": ["1984-02-29", "29.02.1984", "02/29/1984", "1984-02-29T08:30:00Z"],
    "day_first_date": ["24/12/2031", "13/01/1900", "31/12/2099", "29/02/1984"],
    "ssn": ["078-05-1120"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+44 20 7946 0958", "+442079460958"],
}
INVALID_PII_VALUES = (
    """2023-02-30 13/13/2020 1850-01-01 31/04/2020 29/02/1900 24/12/2100 2020-01-01Text
    300.1.1.1 1.2.3.4.5 666-12-3456 123456 x4111111111111111""".split()
)


def pseudonymize_texts(spark, texts, key=SECRET_KEY, inverse=False) -> list:
    return (
        pseudonyms.pseudonymize(documents(spark, enumerate(texts)), key, inverse)
        .orderBy("doc_id")
        .collect()
    )


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def iban_remainder(iban: str) -> int:
    return (
        int(
            "".join(
                str(int(character, 36))
                for character in iban[4:] + iban[:4]
                if character != " "
            )
        )
        % 97
    )


def character_classes(value: str) -> list[str]:
    return [
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in value
    ]


@pytest.fixture(scope="module")
def replaced(spark) -> dict:
    values = sum(PII_VALUES.values(), [])
    return dict(zip(values, pseudonymize_texts(spark, values)))


def test_feistel_network_is_an_invertible_mixed_radix_permutation(spark):
    digits = expr("array(id % 7, id DIV 7 % 3, id DIV 21)")
    radices = lit([7, 3, 10])
    permuted_df = spark.range(210).withColumns(
        {"plain": digits, "new": feistel.permute(digits, radices, lit("t"), SECRET_KEY)}
    )
    rows = permuted_df.withColumn(
        "back", feistel.permute(col("new"), radices, lit("t"), SECRET_KEY, inverse=True)
    ).collect()
    assert sorted(row.new for row in rows) == sorted(row.plain for row in rows)
    assert (
        all(row.back == row.plain for row in rows)
        and sum(row.new == row.plain for row in rows) < 6
    )


def test_pseudonyms_preserve_format_and_validity(spark, replaced):
    restored = dict(
        zip(
            replaced,
            pseudonymize_texts(
                spark, [row.text for row in replaced.values()], inverse=True
            ),
        )
    )
    for pii_type, values in PII_VALUES.items():
        for value in values:
            assert replaced[value].text != value and character_classes(
                replaced[value].text
            ) == character_classes(value)
            assert (
                replaced[value][f"n_{pii_type}"]
                == restored[value][f"n_{pii_type}"]
                == 1
                and restored[value].text == value
            )
    assert all(passes_luhn(replaced[value].text) for value in PII_VALUES["card"])
    assert not passes_luhn(replaced[PII_VALUES["account"][0]].text)
    assert [iban_remainder(replaced[value].text) for value in PII_VALUES["iban"]] == [
        1,
        1,
        1,
        2,
    ]


def test_pseudonyms_are_consistent_across_documents_and_formats(spark, replaced):
    mapping = {value: row.text for value, row in replaced.items()}
    assert (
        mapping["4111 1111 1111 1111"].replace(" ", "") == mapping["4111111111111111"]
    )
    assert (
        mapping["DE89 3704 0044 0532 0130 00"].replace(" ", "")
        == mapping["DE89370400440532013000"]
    )
    assert mapping["29.02.1984"].split(".")[::-1] == mapping["1984-02-29"].split("-")
    assert mapping["1984-02-29T08:30:00Z"] == mapping["1984-02-29"] + "T08:30:00Z"
    assert re.sub(r"\D", "", mapping["+1 (202) 555-0143"]) == "1" + mapping[
        "202-555-0143"
    ].replace("-", "")
    long_text = generate_prose(30_000, 0)
    (row,) = pseudonymize_texts(
        spark, [f"{long_text} ({'; '.join(mapping)}). Again {PII_VALUES['ip'][0]}."]
    )
    assert (
        row.text
        == f"{long_text} ({'; '.join(mapping.values())}). Again {mapping[PII_VALUES['ip'][0]]}."
        and row.n_ip == 3
    )


def test_different_keys_produce_different_pseudonyms(spark, replaced):
    assert all(
        a.text != b.text
        for a, b in zip(
            replaced.values(),
            pseudonymize_texts(spark, replaced, "another made-up key"),
        )
    )


def test_distinct_dates_map_to_distinct_valid_dates(spark):
    dates = [
        date(1900, 1, 1) + timedelta(offset)
        for offset in (*range(0, 73_049, 97), 73_048)
    ]
    (row,) = pseudonymize_texts(spark, [", ".join(map(str, dates))])
    pseudonymized = set(map(date.fromisoformat, row.text.split(", ")))
    assert len(pseudonymized) == len(dates) and all(
        1900 <= day.year <= 2099 for day in pseudonymized
    )


def test_invalid_values_and_edge_case_rows_are_unchanged(spark):
    assert [
        row.text for row in pseudonymize_texts(spark, INVALID_PII_VALUES)
    ] == INVALID_PII_VALUES
    result = pseudonyms.pseudonymize(edge_case_documents(spark), SECRET_KEY).select(
        "doc_id", "text", "n_email", "row"
    )
    assert_rows_equal_unordered(
        result.collect(), [(*row, 0, "extra") for row in edge_case_rows()]
    )
    assert (
        pseudonymize_texts(
            spark, [], pseudonyms.derive_corpus_key(documents(spark, []))
        )
        == []
    )


def test_job_replaces_only_pii_in_sample_data(spark, sample_dir):
    with session_settings(spark, {jobs.PSEUDONYM_KEY_SETTING: SECRET_KEY}):
        result = jobs.pseudonymize_documents(spark, sample_dir)
    assert not re.search(
        f"Python|Pandas|Arrow|Exchange|{SECRET_KEY}", physical_plan(result)
    )
    output_texts = dict(result.select("doc_id", "text").collect())
    pii_count = 0
    for row in read_rows(sample_dir, "documents"):
        values = re.findall(
            r"[\w.]+@[\w.]+|\d{16}|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}",
            row["text"],
        )
        assert not any(value in output_texts[row["doc_id"]] for value in values)
        assert values or output_texts[row["doc_id"]] == row["text"]
        pii_count += len(values)
    assert pii_count > 20


def test_derived_key_depends_on_content_but_not_row_order(spark):
    keys = [
        pseudonyms.derive_corpus_key(documents(spark, enumerate(texts)))
        for texts in ("abc", "cab", "abd")
    ]
    assert keys[0] == keys[1] != keys[2]
