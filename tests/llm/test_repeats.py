import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.queries import suffix_array_dedup
from starmart.llm.repeats import deduplicate_passages, remove_repeats
from starmart.llm.suffix_sort import SuffixArray
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    make_docs_df,
    mixed_corpus,
    generate_text,
    read_sample_table,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"\xff", b"ab", b"a" * 9, b"\0" * 11]), max_size=60
).map(b"".join)


@settings(database=None, deadline=None)
@given(REPETITIVE_BYTES)
def test_refinement_sorts_all_suffixes(data):
    order = SuffixArray(np.frombuffer(data, np.uint8), depth=len(data) + 9).order
    assert list(order) == sorted(range(len(data)), key=lambda start: data[start:])


@settings(database=None, deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 30))
def test_depth_limited_suffix_array_finds_repeated_windows(data, depth):
    windows = [data[start : start + depth] for start in range(len(data))]
    occurrence_counts = np.array([len(window) == depth for window in windows], np.uint8)
    is_repeated = SuffixArray(np.frombuffer(data, np.uint8), depth).repeated(
        occurrence_counts
    )
    assert list(is_repeated) == [
        len(window) == depth and windows.count(window) > 1 for window in windows
    ]


@pytest.mark.parametrize("min_bytes", [1, 13, 200])
def test_remove_repeats_matches_brute_force(spark, min_bytes):
    texts = mixed_corpus()
    result = remove_repeats(make_docs_df(spark, texts), min_bytes)
    assert collect_by_doc_id(
        result, "repeats", "kept_bytes"
    ) == brute_force.remove_repeated_spans(texts, min_bytes)


def test_splitting_skewed_anchors_preserves_all_matches(spark, as_if_huge):
    texts = [*mixed_corpus(), *mixed_corpus()[::3]]
    result = remove_repeats(make_docs_df(spark, texts), 200, pieces_per_anchor=2)
    assert collect_by_doc_id(
        result, "repeats", "kept_bytes"
    ) == brute_force.remove_repeated_spans(texts, 200)


def test_finds_repeated_passages_anywhere_in_long_text(spark):
    long_text = generate_text(1, 60_000)
    texts = [
        long_text,
        long_text[:300],
        long_text[28_000:36_000],
        long_text[-300:],
        "x" * 100_000,
    ]
    assert collect_by_doc_id(
        remove_repeats(make_docs_df(spark, texts)), "repeats", "kept_bytes"
    ) == brute_force.remove_repeated_spans(texts, 200)


def test_match_boundary_conditions(spark):
    texts = [
        "1abcd2",
        "3abcd4",
        "5wxy6",
        "7wxy8",
        "mn",
        "op",
        "mnop",
        "qqqq",
        "rrrrr",
        "éefgh語",
        "©efgh誤",
    ]
    expected = ["12", "34", "5wxy6", "7wxy8", "mn", "op", "mnop", "qqqq", "", "", ""]
    assert (
        collect_by_doc_id(remove_repeats(make_docs_df(spark, texts), 4), "kept_text")
        == expected
    )


def test_drops_only_rows_emptied_by_deduplication(spark):
    result = deduplicate_passages(
        make_docs_df(spark, ["abcd\n", "x abcd", None, "", "other"]), 4
    )
    assert sorted(result.collect()) == [(1, "x "), (2, None), (3, ""), (4, "other")]


def test_suffix_array_dedup_query_on_sample_data(spark, data_dir):
    texts = read_sample_table(data_dir / "sf0.001")["text"]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            texts, brute_force.remove_repeated_spans(texts, 200), strict=True
        )
    ]
    result = suffix_array_dedup(spark, str(data_dir / "sf0.001"))
    assert (
        collect_by_doc_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
