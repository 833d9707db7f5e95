"""Tests for pseudonymisation. All numbers, addresses and keys are fake or published examples."""

import re
from datetime import date
from ipaddress import IPv4Address

from pyspark.sql.functions import col, lit

from tallyhouse.llm import plans
from tallyhouse.llm.pseudonyms import permute, pseudonymise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_document_texts,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def pseudonymize_texts(spark, texts, key="test key"):
    result = pseudonymise(documents(spark, enumerate(texts)), key)
    return [text for _, text in collect_sorted_rows(result, "doc_id", "text")]


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def passes_luhn(number):
    digits = map(int, reversed(re.sub("[^0-9]", "", number)))
    return (
        sum(sum(divmod(d * (1 + index % 2), 10)) for index, d in enumerate(digits)) % 10
        == 0
    )


def is_iban(number):
    compact = number.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def test_feistel_network_permutes_entire_domain(spark):
    symbols = spark.range(7 * 10 * 26).selectExpr(
        "array(id % 7, id div 7 % 10, id div 70) AS s"
    )
    pairs = symbols.select("s", permute(col("s"), lit([7, 10, 26]), "key")).collect()
    assert sorted(new for _, new in pairs) == sorted(old for old, _ in pairs)
    assert sum(old == new for old, new in pairs) < 10


def test_preserves_format_and_validity_for_each_pii_type(spark):
    validators = {
        "4111111111111111": passes_luhn,
        "5500-0000-0000-0004": passes_luhn,
        "3782 822463 10005": passes_luhn,
        "DE89370400440532013000": is_iban,
        "GB82 WEST 1234 5698 7654 32": is_iban,
        "+1 (415) 555-0132": lambda value: value.startswith("+1 "),
        "+44 20 7946 0958": lambda value: value.startswith("+44 "),
        "415-555-0132": bool,
        "078-05-1120": lambda value: not re.search("^(000|666|9)|-00-|-0000", value),
        "1984-02-29": date.fromisoformat,
        "31.12.2099": lambda value: date(*map(int, reversed(value.split(".")))),
        "Jane.Doe+7@mail.example.com": lambda value: value.endswith(
            "@mail.example.com"
        ),
    }
    texts = pseudonymize_texts(
        spark, [f"see {value}, or" for value in [*validators, "192.0.2.17"]]
    )
    *pseudonyms, ip_address = (re.fullmatch("see (.*), or", text)[1] for text in texts)
    for (old, is_valid), new in zip(validators.items(), pseudonyms, strict=True):
        assert new != old and shape(new) == shape(old) and is_valid(new), old
    assert IPv4Address(ip_address) != IPv4Address("192.0.2.17")


def test_pseudonyms_are_consistent_across_formats_and_differ_by_key(spark):
    texts = [
        "4111111111111111",
        "a\n4111 1111 1111 1111.",
        "+1 (415) 555-0132",
        "415.555.0132",
    ]
    texts += ["1984-02-29", "29.02.1984", "02/29/1984", "29/02/1984"]
    card, spaced_card, phone, dotted_phone, *dates = pseudonymize_texts(spark, texts)
    assert card == re.sub(r"\D", "", spaced_card)
    assert re.sub(r"\D", "", phone) == "1" + dotted_phone.replace(".", "")
    assert len({tuple(sorted(re.findall(r"\d+", date_str))) for date_str in dates}) == 1
    assert pseudonymize_texts(spark, texts[:1], "another key") != [card]


def test_distinct_values_get_distinct_pseudonyms(spark):
    ssns = [f"{area:03d}-01-0001" for area in range(1, 900) if area != 666]
    dates = [
        date.fromordinal(date(2099, 12, 31).toordinal() - n).isoformat()
        for n in range(900)
    ]
    new_ssns, new_dates = map(
        str.split, pseudonymize_texts(spark, [" ".join(ssns), " ".join(dates)])
    )
    assert len(set(new_ssns)) == len(ssns) and not any(
        ssn[:3] == "666" for ssn in new_ssns
    )
    assert (
        len(set(new_dates)) == len(dates)
        and "1900" < min(new_dates) < max(new_dates) < "2100"
    )


def test_values_that_fail_validation_are_unchanged(spark):
    texts = ["4111111111111112", "DE89370400440532013001", "666-12-3456", "123-00-4567"]
    texts += [
        "2023-02-29",
        "13/13/2020",
        "256.1.1.1",
        "1.2.3.4.5",
        "v2.0",
        "a4111111111111111f",
    ]
    assert pseudonymize_texts(spark, texts + EDGE_CASE_TEXTS) == texts + EDGE_CASE_TEXTS


def test_handles_edge_case_rows(spark):
    long_text = "a1" * 200_000 + " 1" * 100_000 + " or 192.0.2.17"
    rows = [
        (1, None),
        (2, long_text),
        (None, "192.0.2.17 x@example.com"),
        (3, ""),
        (3, ""),
    ]
    result = pseudonymise(
        add_conflicting_columns(documents(spark, rows), "n_pseudonyms", "kinds"), "key"
    )
    assert collect_sorted_rows(result, "doc_id", "n_pseudonyms", "pseudonym_kinds") == [
        (None, 2, ["email", "ip_address"]),
        (1, 0, []),
        (2, 1, ["ip_address"]),
        (3, 0, []),
        (3, 0, []),
    ]
    assert pseudonymise(documents(spark, []), "key").collect() == []


def test_query_replaces_all_pii_and_preserves_other_text(spark, sample_dir):
    pii_pattern = (
        r"\S+@[a-z0-9.]+\.com|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+|\b[2-6]\d{15}\b"
    )
    result = plans.pseudonymised_texts(spark, sample_dir)
    new_texts = dict(collect_sorted_rows(result, "doc_id", "text"))
    for doc_id, text in read_document_texts(sample_dir):
        assert re.split(pii_pattern, new_texts[doc_id]) == re.split(pii_pattern, text)
        for value in re.findall(pii_pattern, text):
            assert (value in new_texts[doc_id]) == (
                value.isdigit() and not passes_luhn(value)
            )
    assert not re.search("Python|Pandas|InArrow|Exchange", get_physical_plan(result))
