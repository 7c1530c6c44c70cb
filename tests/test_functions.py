"""Tests for the text matching, JSON, date, label and exact mean functions."""

import json
import re
import sys
import unicodedata
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import (
    month_number,
    month_start,
    shift_months,
    utc_day,
    utc_hour,
)
from starmart.functions.json import (
    is_json,
    json_at,
    json_contains,
    json_length,
    with_json_fields,
)
from starmart.functions.labels import stock_status, discount_tier, spend_trend
from starmart.functions.measures import exact_mean, exact_ratio
from starmart.functions.text import (
    normalize_text,
    normalize_literal,
    match_key,
    strip_query_and_fragment,
)


def evaluate(spark, schema, rows, expression):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_match_key_agrees_with_unicode_collation(spark):
    texts = [
        "Zoë",
        "ZOE",
        "zoë  ",
        " zoe",
        "zoe\t",
        "",
        "  ",
        "Ṕ1",
        "p1",
        "Straße",
        "STRASSE",
        "Ångström",
    ]
    texts += [
        "angstrom",
        "ΟΔΌΣ",
        "οδος",
        "Ёлка",
        "елка",
        "İstanbul",
        "istanbul",
        "ガ",
        "カ",
        "कि",
        "क",
        "😀",
        "😁",
    ]
    pairs = [(left, right) for left in texts for right in texts]
    collation_match = F.collate("a", "UNICODE_CI_AI_RTRIM") == F.collate(
        "b", "UNICODE_CI_AI_RTRIM"
    )
    results = evaluate(
        spark,
        "a string, b string",
        pairs,
        (match_key("a") == match_key("b")) == collation_match,
    )
    assert [
        pair for pair, agrees in zip(pairs, results, strict=True) if not agrees
    ] == []


def test_match_key_strips_accents_but_preserves_strokes(spark):
    assert evaluate(spark, "t string", ["Søren", "łódź", "đặng"], match_key("t")) == [
        "SØREN",
        "ŁODZ",
        "ĐANG",
    ]


def test_match_key_known_differences_from_unicode_collation(spark):
    collation_only_pairs = [
        ("ø", "o"),
        ("ł", "l"),
        ("đ", "d"),
        ("æ", "ae"),
        ("Ａ", "A"),
        ("カ", "か"),
        ("a\x01", "a"),
    ]
    collation_only_pairs += [
        ("\u0663", "3"),
        ("\u2018", "'"),
        ("a\u00a0b", "a b"),
        ("a\ufe0f", "a"),
        ("\u037e", ";"),
    ]
    pairs = [*collation_only_pairs, ("\uac00", "\u1100\u1161"), ("ılık", "ilik")]
    collation_match = F.collate("a", "UNICODE_CI_AI_RTRIM") == F.collate(
        "b", "UNICODE_CI_AI_RTRIM"
    )
    results = evaluate(
        spark,
        "a string, b string",
        pairs,
        F.array(match_key("a") == match_key("b"), collation_match),
    )
    assert results == [[False, True]] * 13 + [[True, False]]


def test_match_key_collates_equal_to_input_except_for_known_characters(spark):
    named_chars = "".join(
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.name(char, "")
    )
    text_df = spark.createDataFrame([(named_chars,)], "t string")
    chars_df = text_df.selectExpr("explode(regexp_extract_all(t, '(?s).', 0)) AS t")
    differs = F.collate("t", "UNICODE_CI_AI_RTRIM") != F.collate(
        match_key("t"), "UNICODE_CI_AI_RTRIM"
    )
    names = [unicodedata.name(row.t) for row in chars_df.where(differs).collect()]
    known_exceptions = (
        "DOTLESS I$|SHORT I$|WITH (HAMZA|MADDA)|GEGRAMMENI|^COMBINING (LATIN|US ABOVE)"
    )
    assert (
        names
        and [name for name in names if not re.search(known_exceptions, name)] == []
    )


def test_normalize_literal_matches_normalize_text(spark):
    texts = ["Café", "café", "STRAẞE", "Straße", "ΟΔΌΣ", "5G", "İ", "ケイト", "Łódź"]
    assert evaluate(spark, "t string", texts, normalize_text("t")) == [
        normalize_literal(text) for text in texts
    ]


def test_strips_query_and_fragment_from_url(spark):
    urls = ["/a?x#y", "/a#y?x", "/a", "?", None]
    assert evaluate(spark, "url string", urls, strip_query_and_fragment("url")) == [
        "/a",
        "/a",
        "/a",
        "",
        None,
    ]


def test_is_json_accepts_only_a_single_strict_json_value(spark):
    valid = [
        "1",
        '"a"',
        "null",
        " [] ",
        '{"a": 1, "a": 2}',
        '{"a": [1e400, "\\u00e9"]}',
    ]
    valid += [json.dumps({f"member{n}": "text" for n in range(50_000)})]
    # Synthetic, deliberately malformed JSON.
    invalid = [
        "",
        " ",
        "1,2",
        "1 2",
        "{} x",
        "{}]",
        "[1,]",
        "{'a': 1}",
        "NaN",
        "01",
        '"\n"',
        '"\\x"',
        "{",
        None,
    ]
    invalid += ['{"a": 01}', '{"a": 1,}', '{"a": "\t"}', '{"a": 1}}', '{"a": nul}']
    results = evaluate(spark, "t string", valid + invalid, is_json("t"))
    assert results == [True] * len(valid) + [False] * len(invalid)


def test_extracts_json_fields_of_any_type(spark):
    values = [
        [1, 2],
        {"a": 1},
        "x",
        None,
        [],
        "premium",
        ["a", "premium"],
        "Premium",
        [["premium"]],
    ]
    texts = [
        json.dumps({"other": {"m": 0}, "m": value}, indent=1) for value in values
    ] + ["{}", '[{"m": 1}]']
    df = with_json_fields(
        spark.createDataFrame([(text,) for text in texts], "t string"), "t", "m"
    )
    results = df.select("m", json_length("m"), json_contains("m", "premium")).collect()
    assert [row[0] for row in results] == [
        json.dumps(v, separators=(",", ":")) for v in values
    ] + [None, None]
    assert [row[1] for row in results] == [2, 1, 1, 1, 0, 1, 2, 1, 1, None, None]
    assert [index for index, row in enumerate(results) if row[2]] == [5, 6]


def test_json_at_reads_nested_paths_and_preserves_scalar_types(spark):
    texts = [
        '{"a": [{"b": [1, true]}]}',
        '{"a": [{"b": "1"}]}',
        '{"a": []}',
        '{"a": [{"b": 1}]} x',
    ]
    df = spark.createDataFrame([(text,) for text in texts], "t string").withColumn(
        "v", json_at("t", "$.a[0].b")
    )
    results = [tuple(row) for row in df.select("v", json_contains("v", 1)).collect()]
    assert results == [("[1,true]", True), ('"1"', False), (None, None), (None, None)]


@pytest.mark.parametrize(
    ("months", "expected"),
    [(-3, date(2024, 2, 29)), (-6, date(2023, 11, 30)), (8, date(2025, 1, 31))],
)
def test_shift_months_clamps_day_to_target_month_only(months, expected):
    assert shift_months(date(2024, 5, 31), months) == expected


def test_month_start_converts_month_number_to_first_day(spark):
    days = [date(1900, 1, 31), date(2024, 12, 31)]
    assert evaluate(spark, "d date", days, month_start(month_number("d"))) == [
        d.replace(day=1) for d in days
    ]


def test_utc_day_and_hour_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    timestamps = [
        datetime(2024, 1, 31, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    ]
    hours = [
        ts.replace(minute=0, second=0, microsecond=0).timestamp() for ts in timestamps
    ]
    assert evaluate(spark, "t timestamp", timestamps, utc_day("t")) == [
        ts.date() for ts in timestamps
    ]
    assert (
        evaluate(spark, "t timestamp", timestamps, F.unix_seconds(utc_hour("t")))
        == hours
    )


def test_discount_tier_thresholds_are_inclusive(spark):
    values = [
        None,
        *map(Decimal, ["-1", "4999.99", "5000", "19999.99", "20000", "50000"]),
    ]
    tiers = evaluate(spark, "v decimal(15,2)", values, discount_tier("v"))
    assert tiers == [
        "BRONZE",
        "BRONZE",
        "BRONZE",
        "SILVER",
        "SILVER",
        "GOLD",
        "PLATINUM",
    ]


def test_spend_trend_is_exact_at_thresholds(spark):
    cases = {
        ("110.01", "100"): "GROWING",
        ("110", "100"): "STABLE",
        ("90", "100"): "STABLE",
        ("89.99", "100"): "DECLINING",
        ("0.36", "0.40"): "STABLE",
        ("0", "0"): "NEW",
        ("-100", "-100"): "GROWING",
    }
    rows = [tuple(map(Decimal, pair)) for pair in cases]
    assert evaluate(
        spark, "a decimal(22,2), b decimal(22,2)", rows, spend_trend("a", "b")
    ) == list(cases.values())


def test_stock_status_defaults_to_in_stock_for_nulls(spark):
    rows = [(0, 5), (5, 5), (6, 5), (1, None), (None, 5)]
    statuses = evaluate(
        spark, "quantity_available int, reorder_point int", rows, stock_status()
    )
    assert statuses == ["OUT_OF_STOCK", "LOW_STOCK", "IN_STOCK", "IN_STOCK", "IN_STOCK"]


def test_exact_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    rows = [
        (Decimal("0.01"), 20_000),
        (Decimal("-0.01"), 20_000),
        (Decimal("0.01"), 20_001),
        (Decimal(1), 0),
    ]
    ratios = evaluate(
        spark, "a decimal(22,2), n bigint", rows, exact_ratio(F.col("a"), F.col("n"))
    )
    assert ratios == [Decimal("0.000001"), Decimal("-0.000001"), 0, None]


def test_exact_mean_preserves_precision_for_large_amounts(spark):
    amounts = [Decimal("99999999.99")] * 31 + [Decimal("99999999.98")]
    assert evaluate(spark, "a decimal(10,2)", amounts, exact_mean("a")) == [
        Decimal("99999999.989688")
    ]
