"""Test every operator and pipeline stage on empty tables, edge-case IDs, duplicate rows and column name conflicts."""

import pickle
import subprocess
import sys
from collections import Counter

import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm.decontamination import find_leaks
from starmart.llm.jaccard import JaccardJoin
from starmart.llm.language_model import score_texts, train_language_model
from starmart.llm.licenses import scan_licenses
from starmart.llm.pieces import encode
from starmart.llm.quality import score_quality, train_quality_model
from starmart.llm.repeats import remove_repeats
from starmart.llm.sharding import assign_shards
from starmart.llm.token_counts import count_tokens
from starmart.llm.toxicity import score_toxicity, train_toxicity_model
from starmart.llm.vocabulary import load_vocabulary
from tests.llm.corpora import make_docs_df, generate_text

CONFLICTING_COLUMNS = (
    "digest data result size first rank row label toxicity leaks repeats kept_text spans words keywords copy part "
    "Score IDS n_tokens n_shingles shard kept aside_0 aside_1 _stand_in _group _wanted odd.name"
).split()

ROWS = [
    (1, generate_text(1, 90)),
    (1, generate_text(1, 90)),
    (1, generate_text(2, 90)),
    (None, generate_text(3, 90)),
    (None, None),
    (-5, ""),
]

UNPICKLE_SCRIPT = """
import pickle, sys, pyspark.core.broadcast
pyspark.core.broadcast._from_id = int
sys.modules["starmart"] = None
list(map(pickle.loads, pickle.load(sys.stdin.buffer)))
"""


def make_labels_df(docs):
    return docs.selectExpr(
        "doc_id", "int(doc_id > 0) AS quality", "int(doc_id > 0) AS toxic", "text"
    )


OPERATORS = {
    "repeats": remove_repeats,
    "pieces": lambda docs: encode(docs, load_vocabulary(), verify=True),
    "token_counts": lambda docs: count_tokens(docs, load_vocabulary()),
    "language_model": lambda docs: score_texts(docs, train_language_model(docs)),
    "decontamination": lambda docs: find_leaks(
        docs, docs.withColumn("item_id", F.col("doc_id"))
    ),
    "jaccard": JaccardJoin().groups,
    "quality": lambda docs: score_quality(
        docs, train_quality_model(docs, make_labels_df(docs))
    ),
    "sharding": lambda docs: assign_shards(docs, 16),
    "licenses": scan_licenses,
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, make_labels_df(docs))
    ),
}


def make_edge_case_docs(spark):
    ids, texts = zip(*ROWS, strict=True)
    return make_docs_df(spark, texts, ids).select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


@pytest.fixture
def executors_without_the_package(monkeypatch):
    """On teardown, unpickle all code sent to executors in a subprocess that cannot import ``starmart``."""
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def spy_dumps(serializer, value):
        payloads.append(original_dumps(serializer, value))
        return payloads[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", spy_dumps)
    yield
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_SCRIPT],
        input=pickle.dumps(payloads),
        check=True,
    )


@pytest.mark.usefixtures("executors_without_the_package")
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(spark, name):
    empty_df = OPERATORS[name](make_docs_df(spark, []))
    assert not empty_df.collect()

    result = OPERATORS[name](make_edge_case_docs(spark)).toArrow()
    assert Counter(result["doc_id"].to_pylist()) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    passthrough_columns = (
        []
        if name == "language_model"
        else [
            column
            for column in CONFLICTING_COLUMNS
            if column.lower() not in empty_df.columns
        ]
    )
    assert sorted(result.column_names) == sorted(
        [*empty_df.columns, *passthrough_columns]
    )
    assert all(
        set(result[column].to_pylist()) == {"mine"} for column in passthrough_columns
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_clean_and_empty_texts(spark, tmp_path, name, stage):
    spark.createDataFrame([(None, None)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame([(None, None)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert not stage(spark, make_docs_df(spark, []), str(tmp_path)).collect()

    docs = make_edge_case_docs(spark)
    result = stage(spark, docs, str(tmp_path))
    if name == "sentencepiece":
        assert [row.round_trip for row in result.collect()] == [True] * len(ROWS)
        return
    expected_rows = {
        "ngram_jaccard_join": ROWS[1:],
        "suffix_array_dedup": ROWS[2:],
    }.get(name, ROWS)
    assert result.dtypes == docs.dtypes
    assert Counter(map(tuple, result.collect())) == Counter(
        (*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in expected_rows
    )
