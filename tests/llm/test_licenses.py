from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.llm.license_rules import FAMILY, NAME, RULES, Rule
from starmart.llm.licenses import scan_licenses
from starmart.llm.queries import license_scan
from tests.building import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    generate_text,
    read_sample_table,
)

BASE_COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels")

# Synthetic license notices mapped to the expected labels of their findings.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Under the GNU General Public License, version 3.": ["gpl-3.0"],
    "See the GNU Lesser General Public License.": ["lgpl"],
    "Dual licensed: GPLv3 or BSD-3-Clause": ["dual-license", "gpl-3.0", "bsd-3-clause"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "This is not released under the Apache License 2.0.": [],
    "Copyright (c) 2021 Someone. All rights\nreserved.": [
        "copyright-notice",
        "all-rights-reserved",
    ],
    "Er kam mit dem Zug; a general rule for the public.": [],
}


def test_base_phrases_match_brute_force(spark):
    edge_cases = [
        "MIT_license mit\n\nLICENSE",
        "permit license",
        "mit licenses",
        "émit license",
        "MİT license",
    ]
    edge_cases += ["mit mit license"]
    texts = [
        *NOTICES,
        *EDGE_CASE_TEXTS,
        *edge_cases,
        f"{generate_text(1, 100_000)} apache license",
        "MIT License, " * 30_000,
    ]
    assert collect_by_doc_id(
        scan_licenses(make_docs_df(spark, texts)), *BASE_COLUMNS
    ) == list(map(brute_force.base_licenses, texts))


def test_scan_selects_most_specific_match_and_preserves_base_labels(spark):
    results = collect_by_doc_id(
        scan_licenses(make_docs_df(spark, list(NOTICES))),
        "findings",
        "base_labels",
        "labels",
        "score",
    )
    for expected, (findings, base_labels, labels, score) in zip(
        NOTICES.values(), results, strict=True
    ):
        assert [finding["label"] for finding in findings] == expected
        assert labels == sorted({*expected, *base_labels}) and (
            0 < score <= 1 if expected else score == 0
        )


def test_match_is_suppressed_only_by_enclosing_match_of_equal_or_higher_priority(spark):
    rules = [
        Rule("weak_outer", ("b",), "a b c d", FAMILY),
        Rule("strong", ("b",), "b c", NAME),
        Rule("later_twin", ("b",), "b c", NAME),
        Rule("inner", ("c",), "c", NAME),
        Rule("overlapping", ("d",), "d e", FAMILY),
        Rule("not_opened", ("z",), "e", NAME),
    ]
    (findings,) = collect_by_doc_id(
        scan_licenses(make_docs_df(spark, ["a b c d e c"]), rules), "findings"
    )
    spans = [
        (finding["label"], finding["first_word"], finding["last_word"])
        for finding in findings
    ]
    assert spans == [
        ("weak_outer", 0, 3),
        ("strong", 1, 2),
        ("overlapping", 3, 4),
        ("inner", 5, 5),
    ]


@settings(
    max_examples=25,
    database=None,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    for rule in RULES:
        assert set(rule.keywords) & set(
            data.draw(st.from_regex(rule.pattern, fullmatch=True)).split(" ")
        ), rule


def test_license_query_on_sample_data_avoids_python_udfs_and_shuffles(spark, data_dir):
    result = license_scan(spark, str(data_dir / "sf0.01"))
    expected = map(
        brute_force.base_licenses, read_sample_table(data_dir / "sf0.01")["text"]
    )
    assert collect_by_doc_id(result, *BASE_COLUMNS) == [
        (*counts, ",".join(labels)) for *counts, labels in expected
    ]
    plan = get_physical_plan(result.where("score > 0.5"))
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("regexp_extract_all") == 1
    )
