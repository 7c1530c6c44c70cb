import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.boosting import fit_forest
from starmart.llm.corpus import sample_labelled_documents
from starmart.llm.quality import score_quality, text_statistics, train_quality_model
from starmart.llm.queries import quality_rules, read_table, toxicity_scores
from starmart.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    make_docs_df,
    mixed_corpus,
    generate_text,
    read_sample_table,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic insults used only for testing.
INSULTS = ("grubwhistle", "zorgblatt", "flumphwit")


def make_labels_df(spark, labels):
    return spark.createDataFrame(
        [(doc_id, label, label) for doc_id, label in enumerate(labels)],
        "doc_id long, quality int, toxic int",
    )


def test_sampling_is_bounded_and_skips_invalid_labels(spark):
    docs = make_docs_df(spark, [*"abcdefgh", "z", None], [*range(8), 0, None])
    labels = [
        (0, 0),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (99, 1),
        *((n, 0) for n in range(3, 8)),
    ]
    sample = sample_labelled_documents(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int"), "toxic", 2
    ).collect()
    assert min(sample) == (0, 1, "a") and [row.label for row in sorted(sample)] == [
        1,
        0,
        0,
    ]


def test_text_statistics_match_brute_force(spark):
    edge_cases = [
        "a\nb\na\n \n \na\r\na",
        "a b c a b c",
        "a a a",
        "a a a a",
        "\n\nx\n",
        "#*$%&|<>@!",
        generate_text(1, 200_000),
    ]
    texts = [*mixed_corpus(), *edge_cases]
    assert collect_by_doc_id(
        text_statistics(make_docs_df(spark, texts)), *COUNT_COLUMNS
    ) == list(map(brute_force.text_statistics, texts))


def test_quality_falls_back_to_base_rules_without_labels(spark):
    def make_text(n_unique, n_repeated):
        return " ".join(
            [f"u{n}" for n in range(n_unique)]
            + [f"t{n}" for n in range(n_repeated)] * 2
        )

    docs = make_docs_df(
        spark,
        [
            make_text(49, 0),
            make_text(50, 0),
            make_text(30, 15),
            make_text(29, 15),
            None,
        ],
    )
    scored_df = score_quality(
        docs, train_quality_model(docs, make_labels_df(spark, []))
    )
    assert collect_by_doc_id(scored_df, "base_failed", "kept") == [
        (failed, not failed) for failed in (True, False, False, True, True)
    ]


def test_forest_generalises_and_enforces_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (
        features[:, 0]
        + 0.3 * np.sin(20 * features[:, 0])
        - features[:, 1]
        + np.abs(features[:, 2] - 0.5)
        > 0.25
    )
    unconstrained, constrained = (
        fit_forest(features[:2000], labels[:2000], np.array(constraints), 40)
        for constraints in ([0, 0, 0], [1, -1, 0])
    )
    assert (
        (unconstrained.probabilities(features[2000:]) >= 0.5) == labels[2000:]
    ).mean() > 0.92
    assert (
        (constrained.probabilities(features[2000:]) >= 0.5) == labels[2000:]
    ).mean() > 0.8

    def probability_delta(forest, step):
        return forest.probabilities(features + step) - forest.probabilities(features)

    assert probability_delta(unconstrained, [0.05, 0, 0]).min() < -0.1
    assert (
        probability_delta(constrained, [0.05, 0, 0]).min()
        >= 0
        >= probability_delta(constrained, [0, 0.05, 0]).max()
    )


def test_quality_on_held_out_documents(spark, data_dir):
    docs, labels_df = (
        read_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs, train_quality_model(docs, labels_df.where("doc_id % 3 > 0"))
    )
    pdf = (
        scored_df.join(labels_df, "doc_id")
        .where("doc_id % 3 = 0 AND NOT base_failed")
        .drop("text")
        .toPandas()
    )
    assert (
        pdf.kept[pdf.quality == 1].mean() > 0.99
        and pdf.kept[pdf.quality == 0].mean() < 0.03
    )


def test_quality_query_on_sample_data(spark, data_dir):
    expected = map(
        brute_force.text_statistics, read_sample_table(data_dir / "sf0.01")["text"]
    )
    assert collect_by_doc_id(
        quality_rules(spark, str(data_dir / "sf0.01")), *COUNT_COLUMNS
    ) == list(expected)


def test_toxicity_detects_unseen_misspellings(spark):
    texts = [
        f"{generate_text(n, 20)} {INSULTS[n % 3] * (n % 2)} {generate_text(n + 500, 20)}"
        for n in range(200)
    ]
    model = train_toxicity_model(
        make_docs_df(spark, texts), make_labels_df(spark, [n % 2 for n in range(200)])
    )
    misspelled = [
        f"{generate_text(900, 25)} {word}"
        for word in ("grubwhisttle", "ZORGBLAT!", "flumphw1t")
    ]
    text_with_toxic_suffix = f"{generate_text(901, 200_000)} {'zorgblatt ' * 10_000}"
    docs = make_docs_df(
        spark, [generate_text(900, 25), None, "", *misspelled, text_with_toxic_suffix]
    )
    assert [
        score >= 0.5
        for score in collect_by_doc_id(score_toxicity(docs, model), "toxicity")
    ] == [False] * 3 + [True] * 4
    assert collect_by_doc_id(drop_toxic(docs, model), "text") == [
        generate_text(900, 25),
        None,
        "",
    ]


def test_benign_words_do_not_mask_toxicity(spark):
    texts = [
        f"{generate_text(n, 40)} {'zorgblatt' if n % 2 else 'thankyou'}"
        for n in range(200)
    ]
    model = train_toxicity_model(
        make_docs_df(spark, texts), make_labels_df(spark, [n % 2 for n in range(200)])
    )
    benign = f"{generate_text(900, 30)} thankyou"
    adversarial = f"{generate_text(900, 30)} zorgblatt thankyou thankyou thankyou"
    assert collect_by_doc_id(
        drop_toxic(make_docs_df(spark, [benign, adversarial]), model), "text"
    ) == [benign]


def test_toxicity_without_discriminative_subwords(spark):
    docs = make_docs_df(spark, ["same words", "words same"])
    model = train_toxicity_model(docs, make_labels_df(spark, [0, 1]))
    assert collect_by_doc_id(score_toxicity(docs, model), "toxicity") == pytest.approx(
        [2 / 5] * 2
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 3), ([0, 0], 1 / 5), ([1, 1], 3 / 5)]
)
def test_toxicity_without_examples_of_both_labels(spark, labels, score):
    docs = make_docs_df(spark, ["a", "b"])
    scored_df = score_toxicity(
        docs, train_toxicity_model(docs, make_labels_df(spark, labels))
    )
    assert collect_by_doc_id(scored_df, "toxicity") == pytest.approx([score] * 2)


def test_toxicity_on_held_out_documents(spark, data_dir):
    sample_dir = str(data_dir / "sf0.1")
    scored_df = (
        toxicity_scores(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .where("held_out")
    )
    positive_rate_by_label = dict(
        scored_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
