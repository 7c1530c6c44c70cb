import pytest

from starmart.llm.jaccard import JaccardJoin
from starmart.llm.queries import ngram_jaccard_join
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    make_docs_df,
    perturb_text,
    mixed_corpus,
    generate_text,
    read_sample_table,
)


def collect_groups(spark, jaccard_join, texts):
    return collect_by_doc_id(
        jaccard_join.groups(make_docs_df(spark, texts)), "n_shingles", "component_id"
    )


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (1, "0.3"), (5, "1")])
def test_groups_match_brute_force(spark, width, threshold):
    texts = mixed_corpus()
    assert collect_groups(
        spark, JaccardJoin(width, float(threshold)), texts
    ) == brute_force.groups(texts, width, threshold)


def test_splitting_skewed_buckets_preserves_connected_components(spark, as_if_huge):
    chain = [generate_text(7, 100)]
    for step in range(30):
        chain.append(perturb_text(chain[-1], 1, step))
    texts = [*chain, *mixed_corpus()]
    assert collect_groups(
        spark, JaccardJoin(block_shingles=1000), texts
    ) == brute_force.groups(texts, 5, "0.8")


def test_pairs_include_all_similar_texts_and_each_exact_duplicate_once(spark):
    texts = mixed_corpus()
    expected = {
        (left, right): similarity
        for (left, right), similarity in brute_force.find_similar_pairs(
            texts, 4, "0.8"
        ).items()
        if texts.index(texts[left]) == left
        and texts.index(texts[right]) in (left, right)
    }
    pairs = (
        JaccardJoin(4, 0.8, block_shingles=3000)
        .pairs(make_docs_df(spark, texts))
        .collect()
    )
    assert sorted(pairs) == sorted(
        (*doc_ids, similarity) for doc_ids, similarity in expected.items()
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    a_words = [f"a{n}" for n in range(20)]
    b_words = [f"b{n}" for n in range(20)]
    long_text = generate_text(1, 30_000)
    texts = [
        " ".join(words) for words in (a_words, a_words[:17], b_words, b_words[:16])
    ]
    texts += [
        long_text,
        perturb_text(long_text, 20, 0),
        f"{long_text} {' '.join(map(str, range(9000)))}",
    ]
    assert [
        component_id
        for _, component_id in collect_groups(spark, JaccardJoin(1, 0.85), texts)
    ] == [0, 0, 2, 3, 4, 4, 6]


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, text),
        (3, perturb_text(text, 1, 0)),
        (None, text),
        (8, other_text),
        (8, other_text),
        (8, "own"),
        (9, None),
        (10, None),
    ]
    ids, texts = zip(*rows, strict=True)
    deduplicated = (
        JaccardJoin().keep_one_per_group(make_docs_df(spark, texts, ids)).collect()
    )
    assert sorted(deduplicated) == sorted([rows[1], rows[3], *rows[5:]])


def test_jaccard_query_on_sample_data(spark, data_dir):
    result = ngram_jaccard_join(spark, str(data_dir / "sf0.01"))
    expected = brute_force.groups(
        read_sample_table(data_dir / "sf0.01")["text"], 4, "0.85"
    )
    assert collect_by_doc_id(result, "n_shingles", "component_id") == expected
