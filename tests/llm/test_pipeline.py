from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm.pieces import decode
from starmart.llm.vocabulary import load_vocabulary
from tests.llm.corpora import (
    collect_by_doc_id,
    make_docs_df,
    perturb_text,
    generate_text,
)


def test_pipeline_removes_toxic_duplicate_and_contaminated_text(spark, tmp_path):
    passage = generate_text(1000, 60)
    benchmark_item = generate_text(1001, 20)
    clean = {n: generate_text(n, 80) for n in range(60)}
    # Synthetic insult used only for testing.
    toxic = {n: f"zorgblatt {generate_text(n, 60)} zorgblatt" for n in range(100, 140)}
    duplicates = {200: clean[0], 201: perturb_text(clean[1], 1, 0)}
    overlapping = {
        300: f"{generate_text(300, 90)}1{passage}2",
        301: f"3{passage}4{generate_text(301, 90)}",
    }
    contaminated = {
        400: f"{generate_text(400, 300)} {benchmark_item} {generate_text(401, 300)}"
    }
    texts_by_id = clean | toxic | duplicates | overlapping | contaminated

    make_docs_df(spark, texts_by_id.values(), texts_by_id).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in clean | toxic if doc_id % 4]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame(
        [(0, benchmark_item)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    original_conf = spark.conf.getAll
    result = decode(corpus_pipeline.run(spark, str(tmp_path)), load_vocabulary())
    assert spark.conf.getAll == original_conf
    expected = clean | {
        doc_id: text.replace(passage, "") for doc_id, text in overlapping.items()
    }
    assert sorted(result.select("doc_id", "text").collect()) == sorted(expected.items())


def test_passage_deduplication_updates_n_chars(spark, tmp_path):
    passage = generate_text(1, 60)
    docs = make_docs_df(spark, [f"é1{passage}", f"{passage}2", None]).withColumn(
        "n_chars", F.lit(999).cast("long")
    )
    result = corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path))
    assert result.dtypes == docs.dtypes and collect_by_doc_id(
        result, "text", "n_chars"
    ) == [("é1", 2), ("2", 1), (None, 999)]
