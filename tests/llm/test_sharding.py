import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.llm.queries import balanced_shards
from starmart.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    collect_by_doc_id,
    make_docs_df,
    mixed_corpus,
    read_sample_table,
)


def shard_imbalance(pdf, column):
    shard_totals = pdf.groupby("shard")[column].sum()
    return (shard_totals.max() - shard_totals.min()) / shard_totals.mean()


def assert_contiguous_slots(pdf):
    for _, slots in pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_shards_are_balanced_by_bytes_tokens_and_rows(spark):
    texts = [
        (f"{n}" + "x" * (n % 400), f"{n}" + " y" * (n % 150), f"{n}")[n % 3]
        for n in range(6000)
    ]
    pdf = assign_shards(make_docs_df(spark, texts), 4).toPandas()
    pdf = pdf.assign(tokens=pdf.text.str.split().str.len(), rows=1)
    assert_contiguous_slots(pdf)
    assert (
        shard_imbalance(pdf, "size") < 0.001
        and max(shard_imbalance(pdf, "tokens"), shard_imbalance(pdf, "rows")) < 0.03
    )


def test_duplicates_are_colocated_regardless_of_input_partitioning(spark):
    docs = make_docs_df(spark, mixed_corpus())
    sharded_df = assign_shards(docs, 3)
    for _, duplicates in (
        sharded_df.toPandas().fillna("").sort_values("doc_id").groupby("text")
    ):
        assert duplicates.shard.nunique() == 1 and set(
            duplicates.slot.diff().dropna()
        ) <= {1}
    assert collect_by_doc_id(sharded_df, "shard", "slot") == collect_by_doc_id(
        assign_shards(docs.repartition(7), 3), "shard", "slot"
    )


@pytest.mark.parametrize(("hot", "shards_with_it"), [("w" * 40, 3), (None, 1)])
def test_hot_key_is_split_only_when_it_exceeds_shard_capacity(
    spark, as_if_huge, hot, shards_with_it
):
    texts = [hot if n % 3 == 0 else f"{n:{n % 80}}" for n in range(3000)]
    pdf = assign_shards(
        make_docs_df(spark, texts), 8, tokens=F.length("text")
    ).toPandas()
    assert_contiguous_slots(pdf)
    assert (
        shard_imbalance(pdf, "size") < 0.01
        and pdf[pdf.doc_id % 3 == 0].shard.nunique() == shards_with_it
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_docs_df(spark, mixed_corpus()), 2), str(tmp_path / "shards")
    )
    slots_by_shard = [
        pq.read_table(tmp_path / "shards" / f"shard={shard}")["slot"].to_pylist()
        for shard in (0, 1)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard) and sum(
        map(len, slots_by_shard)
    ) == len(mixed_corpus())


def test_sharding_query_on_sample_data(spark, data_dir):
    pdf = (
        balanced_shards(spark, str(data_dir / "sf0.01"))
        .toPandas()
        .sort_values("doc_id")
    )
    encoded = [text.encode() for text in read_sample_table(data_dir / "sf0.01")["text"]]
    assert list(zip(pdf["size"], pdf.text_crc32, strict=True)) == [
        (len(data) + 1, zlib.crc32(data)) for data in encoded
    ]
    assert_contiguous_slots(pdf)
    assert set(pdf.shard) == set(range(16)) and shard_imbalance(pdf, "size") < 0.01


def test_many_shards_are_balanced_despite_hot_key(spark):
    text_expr = "if(id % 3 = 0, repeat('same ', 20), concat(id, repeat(' word', int(10 + id % 23)))) AS text"
    sharded_df = assign_shards(
        spark.range(200_000).selectExpr("id AS doc_id", text_expr), 1000
    )
    shards = sharded_df.select("shard", "size", "slot").toPandas().groupby("shard")
    sizes = shards["size"].sum()
    assert len(sizes) == 1000 and sizes.max() < 1.05 * sizes.min()
    assert (shards.slot.nunique() == shards.size()).all() and (
        shards.slot.max() + 1 == shards.size()
    ).all()
