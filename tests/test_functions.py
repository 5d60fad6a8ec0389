"""Test scalar functions against hand-computed values. Contact details and malformed JSON are synthetic."""

import json
import random
from datetime import date

import pytest

from innledger.functions import keys, masking, numbers, payload, periods, text
from innledger.functions.sql import literal
from innledger.operators.fields import with_json_fields
from tests.support.builders import NAN
from tests.support.tables import to_dicts, utc

CASES = {
    masking.mask_email: {
        "mari@inn.example": "m***@inn.example",
        "a@b@c": "a***@c",
        "@b": "***",
        "x": "***",
        "": "",
    },
    masking.mask_phone: {"+372 (55) 01-9": "+*** (**) **-*", "٣": "٣", "": ""},
    masking.mask_address: {"Õue 😀 5": "Õue****", "abc": "abc", "a": "a", "": ""},
    text.clean_code: {
        "12.0": "12",
        "12.0.0": "12.0",
        "12.00": "12.00",
        "12.0\n": "12.0\n",
        ".0": None,
    },
    text.label: {" \tInn\x0b\r\n": "Inn", " Inn": " Inn", " ": None},
    text.county_of: {
        "Tartu ( Elva vald )": "Tartu",
        " Tartu ": "Tartu",
        "(Elva)": None,
    },
    text.municipality_of: {
        "Tartu ( Elva vald )": "Elva vald",
        "A (B) (C)": "C",
        "Tartu": "Tartu",
        "A ( )": None,
    },
    text.list_items: {
        "wifi; hot  tub ,\r\n spa,,": ["wifi", "hot  tub", "spa"],
        " ; ": [],
        "\ta": ["\ta"],
    },
    keys.company_key: {"RK-0012 ": "0012", "unknown": None},
    numbers.number: {
        "12": 12.0,
        "-1.5e1": -15.0,
        " 7 ": 7.0,
        **dict.fromkeys(["NaN", "inf", "2F", "1-2", ""]),
    },
    periods.reporting_quarter_start: {
        date(2025, 10, 1): date(2025, 4, 1),
        date(2025, 11, 30): date(2025, 7, 1),
        date(2025, 1, 1): date(2024, 7, 1),
    },
    periods.quarter_last_day: {20241: date(2024, 3, 31), 20244: date(2024, 12, 31)},
    periods.is_calendar_quarter: {19994: False, 20001: True, 20354: True, 20361: False},
    periods.utc_date: {
        utc("2026-03-31 23:59:59"): date(2026, 3, 31),
        utc("1969-12-31 12:00"): date(1969, 12, 31),
    },
    payload.nan_to_null: {
        '{"a": NaN, "b": [NaN,NaN]}': '{"a": null, "b": [null,null]}',
        '{"NaN": "x: NaN, \\" NaN", "b":NaN}': '{"NaN": "x: NaN, \\" NaN", "b":null}',
        '{"a": "\\\\", "b": NaN}': '{"a": "\\\\", "b": null}',
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_scalar_function(spark, function):
    inputs = [*map(literal, CASES[function]), "NULL"]
    assert list(spark.range(1).selectExpr(*map(function, inputs)).first()) == [
        *CASES[function].values(),
        None,
    ]


def test_surrogate_keys_avoid_concatenation_collisions(spark):
    pairs = [("a|b", "c"), ("a", "b|c"), ("a", ""), ("", "a"), ("", "")]
    actual = (
        spark.range(1)
        .selectExpr(*(keys.surrogate_key(*map(literal, pair)) for pair in pairs))
        .first()
    )
    assert len(set(actual)) == len(pairs) and None not in actual


def test_json_fields_distinguish_numbers_and_nan_from_strings(spark):
    expected = {
        "65740478.0": "65740478.0",
        '"6.5740478E7"': "6.5740478E7",
        "1e22": "10000000000000000000000.0",
        "-0.00001": "-0.00001",
        "123456789012345678901234567890": "123456789012345678901234567890",
        "NaN": None,
        '"NaN"': "NaN",
        '"\\"NaN\\""': '"NaN"',
        '""': None,
        '" "': " ",
    }
    payloads = [(token, f'{{"k": {token}, "K": 1}}') for token in expected]
    df = spark.createDataFrame(payloads, "token STRING, raw_json STRING")
    parsed = to_dicts(with_json_fields(df, {"lower_key": "k", "upper_key": "K"}, {}))
    assert {row["token"]: row["lower_key"] for row in parsed} == expected
    assert {row["upper_key"] for row in parsed} == {"1"}


def test_parsable_flag_matches_python_json_parser(spark):
    rng = random.Random(1)
    base_json = json.dumps(
        {"a": 'x "NaN" \\ õ', "b": NAN, "c": [1.5, None], "d": {"a": 2}, "e": -12},
        ensure_ascii=False,
    )
    candidates = {base_json[:end] for end in range(len(base_json) + 1)}
    for _ in range(3000):
        pos = rng.randrange(len(base_json) + 1)
        candidates.add(
            base_json[:pos]
            + rng.choice("\"\\{}[],: 0.x'\t")
            + base_json[pos + rng.randrange(2) :]
        )

    def is_json_object(candidate: str) -> bool:
        try:
            return isinstance(json.loads(candidate), dict)
        except ValueError:
            return False

    candidates_df = spark.createDataFrame(
        [(candidate,) for candidate in candidates], "raw_json STRING"
    )
    parsed_df = with_json_fields(candidates_df, {"a": "a"}, {"e": "e"})
    assert [
        row["raw_json"]
        for row in to_dicts(parsed_df)
        if row["parsable"] != is_json_object(row["raw_json"])
    ] == []


def test_nan_to_null_handles_large_payload(spark):
    raw_json = json.dumps(
        {
            "list": 'a "NaN"\n' * 50_000,
            **{f"key {n}": "v" for n in range(20_000)},
            "last": NAN,
        }
    )
    df = spark.createDataFrame([(raw_json,)], "raw_json STRING")
    assert (
        df.selectExpr(payload.nan_to_null("raw_json")).first()[0]
        == raw_json.removesuffix("NaN}") + "null}"
    )
