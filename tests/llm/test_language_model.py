import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from starmart.llm import bloom
from starmart.llm.arrays import RaggedArray
from starmart.llm.language_model import score_texts, train_language_model
from starmart.llm.queries import language_model_scores
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    mixed_corpus,
    generate_text,
    read_sample_table,
)

BASE_COLUMNS = ("n_tokens", "n_known", "base_score")


def expected_quantised_count(count):
    """Return the quantised count the Bloom filter should report, computed without the filter."""
    lower_bounds = sorted({math.ceil(1.5**n) for n in range(60)})
    low = max((n for n in lower_bounds if n <= count), default=0)
    high = min(n for n in lower_bounds if n > count)
    return math.sqrt(low * (high - 1))


def interpolated_scores(train_texts, texts, order, prior):
    def get_ngrams_per_token(text):
        tokens = [None] * (order - 1) + brute_force.tokens_of(text)
        return [
            [tuple(window[-n:]) for n in range(1, order + 1)]
            for window in brute_force.word_ngrams(tokens, order)
        ]

    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in get_ngrams_per_token(text)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def probability(unigram, *higher_order_ngrams):
        result = (expected_quantised_count(counts[unigram]) + 0.5) / total
        for ngram in higher_order_ngrams:
            context_count = (
                len(train_texts)
                if ngram[-2] is None
                else expected_quantised_count(counts[ngram[:-1]])
            )
            result = (
                min(expected_quantised_count(counts[ngram]), context_count)
                + prior * result
            ) / (context_count + prior)
        return result

    return [
        sum(math.log10(probability(*ngrams)) for ngrams in get_ngrams_per_token(text))
        for text in texts
    ]


def test_bloom_filter_rarely_overestimates_and_never_underestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 20_000), np.uint64)
    counts = rng.zipf(2.0, len(keys))
    blocks = bloom.build_segment(keys, counts, bits_per_entry=10)
    segments = RaggedArray.of(blocks, [len(blocks)])
    errors = bloom.COUNT_BY_LEVEL[bloom.probe(segments, keys)] - [
        expected_quantised_count(count) for count in counts
    ]
    assert errors.min() > -1e-9 and (errors > 1e-9).mean() < 0.03
    assert (bloom.probe(segments, absent_keys) > 0).mean() < 0.03


def test_segment_lookup_by_fingerprint_matches_full_filter_lookup_by_key():
    rng = np.random.default_rng(1)
    keys = np.sort(rng.integers(0, 2**64, 5000, np.uint64))
    counts = rng.zipf(2.0, 5000) - 1
    segment_masks = [
        bloom.get_segment_ids(keys, 3) == segment_id for segment_id in range(3)
    ]
    segments = [
        bloom.build_segment(keys[mask & (counts > 0)], counts[mask & (counts > 0)], 10)
        for mask in segment_masks
    ]
    levels = bloom.probe(
        RaggedArray.of(np.concatenate(segments), list(map(len, segments))), keys
    )
    for mask, blocks in zip(segment_masks, segments, strict=True):
        assert list(
            bloom.probe(
                RaggedArray.of(blocks, [len(blocks)]), bloom.fingerprints(keys[mask])
            )
        ) == list(levels[mask])


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_brute_force_with_oversized_bloom_filter(spark, order):
    train_texts = mixed_corpus()
    texts = [*train_texts[20:30], generate_text(9, 80), *EDGE_CASE_TEXTS]
    model = train_language_model(
        make_docs_df(spark, train_texts),
        order,
        bits_per_entry=4000,
        text_per_segment=20_000,
    )
    scored_rows = collect_by_doc_id(
        score_texts(make_docs_df(spark, texts), model, prior=5), *BASE_COLUMNS, "score"
    )
    np.testing.assert_allclose(
        [row[:3] for row in scored_rows], brute_force.unigram_scores(train_texts, texts)
    )
    np.testing.assert_allclose(
        [row[3] for row in scored_rows],
        interpolated_scores(train_texts, texts, order, prior=5),
    )


def test_non_broadcast_scores_match_broadcast_scores(spark, as_if_huge):
    model = train_language_model(
        make_docs_df(spark, mixed_corpus()[:12]), text_per_segment=10
    )
    docs = make_docs_df(spark, [*mixed_corpus(), generate_text(5, 500_000)])
    non_broadcast_df = score_texts(docs, model, broadcast_bytes=0, broadcast_words=20)
    np.testing.assert_allclose(
        collect_by_doc_id(non_broadcast_df, *BASE_COLUMNS, "score"),
        collect_by_doc_id(score_texts(docs, model), *BASE_COLUMNS, "score"),
    )


def test_word_order_affects_ngram_score_but_not_unigram_score(spark):
    words = generate_text(1, 200).split()
    model = train_language_model(make_docs_df(spark, [" ".join(words)] * 30))
    docs = make_docs_df(
        spark, [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    )
    (base_score, score), (shuffled_base_score, shuffled_score) = collect_by_doc_id(
        score_texts(docs, model), "base_score", "score"
    )
    assert (
        base_score == pytest.approx(shuffled_base_score)
        and score > shuffled_score + 100
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 1000])
def test_empty_training_set_gives_zero_scores(spark, broadcast_bytes):
    model = train_language_model(make_docs_df(spark, []))
    scored_df = score_texts(
        make_docs_df(spark, ["a b", None]), model, broadcast_bytes=broadcast_bytes
    )
    assert collect_by_doc_id(scored_df, *BASE_COLUMNS, "score") == [
        (3, 0, 0, 0),
        (1, 0, 0, 0),
    ]


def test_language_model_query_on_sample_data(spark, data_dir):
    texts = read_sample_table(data_dir / "sf0.01")["text"]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in range(len(texts))
    ]
    expected = brute_force.unigram_scores(
        [
            text
            for text, is_held_out in zip(texts, held_out, strict=True)
            if not is_held_out
        ],
        texts,
    )
    pdf = (
        language_model_scores(spark, str(data_dir / "sf0.01"))
        .toPandas()
        .sort_values("doc_id")
    )
    np.testing.assert_allclose(pdf[list(BASE_COLUMNS)], expected)
    assert list(pdf.held_out) == held_out and set(pdf.train_tokens) == {
        pdf.n_tokens[~pdf.held_out].sum()
    }
    assert pdf.score[pdf.held_out].sum() > pdf.base_score[pdf.held_out].sum()
