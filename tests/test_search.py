"""Tests for whole-word search."""

import pytest

from starmart.operators.search import SearchQuery, search
from tests.building import collect_sorted

TEXTS = [
    ("Smartphone X", None),
    ("5G router", "the best"),
    ("smartphones", "a smartphone_app, 𐐀smartphone, smartphone𐐀"),
    ("Case", "filler " * 20_000 + "Smartphone-ready, smartphóne, SMARTPHÓNE"),
    ("smart", "phone"),
]


def collect_search_hits(spark, query):
    df = spark.createDataFrame(
        [(n, *text) for n, text in enumerate(TEXTS)], "n int, name string, more string"
    )
    return collect_sorted(search(df, ["name", "more"], {1: query}), "n", "hits")


@pytest.mark.parametrize(
    ("wanted", "expected"),
    [
        (SearchQuery(any_of=["smartphone", "5G"]), [(0, 1), (3, 3)]),
        (
            SearchQuery(any_of=["smartphone", "5G"], min_length=2),
            [(0, 1), (1, 1), (3, 3)],
        ),
        (SearchQuery(all_of=["router", "5G"]), []),
        (SearchQuery(all_of=["CASE", "smartphöne"]), [(3, 4)]),
        (SearchQuery(any_of=["smartphone"], none_of=["ready"]), [(0, 1)]),
        (SearchQuery(any_of=["the"], stop_words=["The"]), []),
        (SearchQuery(any_of=["router"], none_of=["the"], stop_words=["the"]), [(1, 1)]),
    ],
)
def test_search_returns_matching_rows_and_hit_counts(spark, wanted, expected):
    assert collect_search_hits(spark, wanted) == expected


@pytest.mark.parametrize(
    "arguments",
    [{}, {"none_of": ["a"]}, {"any_of": ["two words"]}, {"all_of": ["a.*"]}],
)
def test_search_query_rejects_missing_or_invalid_terms(arguments):
    with pytest.raises(ValueError):
        SearchQuery(**arguments)
