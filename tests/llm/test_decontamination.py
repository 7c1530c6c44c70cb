import pytest

from starmart.llm.decontamination import drop_contaminated, find_leaks
from starmart.llm.queries import benchmark_decontamination
from starmart.sources import scratch
from tests.building import get_physical_plan
from tests.comparing import assert_plans_scale
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    make_docs_df,
    perturb_text,
    generate_text,
    read_sample_table,
)

BENCHMARK_ITEMS = [*(generate_text(n, 3 + 4 * n) for n in range(20)), None, "", "?!"]
TEXTS = [
    *(
        f"{generate_text(50 + n, 30)} {perturb_text(BENCHMARK_ITEMS[n % 20], n // 20, n)} {generate_text(500 + n, 30)}"
        for n in range(60)
    ),
    f"{generate_text(999, 40_000)} {BENCHMARK_ITEMS[4]}",
    " ".join(BENCHMARK_ITEMS[:20]),
    BENCHMARK_ITEMS[9].upper().replace(" ", ",\n"),
    BENCHMARK_ITEMS[0],
    BENCHMARK_ITEMS[0],
    None,
    "",
]


def make_benchmark_df(spark, items, ids=None):
    return make_docs_df(spark, items, ids).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("threshold", ["0.8", "0.3", "1"])
def test_leak_detection_matches_brute_force(spark, threshold):
    leaks_df = find_leaks(
        make_docs_df(spark, TEXTS),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        threshold=float(threshold),
    )
    assert collect_by_doc_id(leaks_df, "leaks") == brute_force.find_contamination(
        TEXTS, BENCHMARK_ITEMS, 5, threshold
    )


def test_non_broadcast_benchmark_matches_brute_force_without_python_udfs(
    spark, as_if_huge, written_plans
):
    leaks_df = find_leaks(
        make_docs_df(spark, TEXTS), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert collect_by_doc_id(leaks_df, "leaks") == brute_force.find_contamination(
        TEXTS, BENCHMARK_ITEMS, 5, "0.8"
    )
    assert_plans_scale([*written_plans, get_physical_plan(leaks_df)])


def test_items_with_duplicate_ids_are_matched_separately_and_reported_once(spark):
    benchmark_df = make_benchmark_df(
        spark,
        [
            BENCHMARK_ITEMS[5],
            BENCHMARK_ITEMS[6],
            BENCHMARK_ITEMS[6],
            BENCHMARK_ITEMS[7],
        ],
        [1, 1, 1, None],
    )
    leaks_df = find_leaks(
        make_docs_df(
            spark,
            [
                BENCHMARK_ITEMS[5],
                f"{BENCHMARK_ITEMS[5]} {BENCHMARK_ITEMS[6]}",
                BENCHMARK_ITEMS[7],
            ],
        ),
        benchmark_df,
    )
    assert collect_by_doc_id(leaks_df, "leaks") == [
        [{"item_id": item_id, "containment": 1.0}] for item_id in (1, 1, None)
    ]


def test_shared_template_does_not_inflate_candidate_pairs(spark, monkeypatch):
    template = generate_text(77, 25)
    saved_tables = []
    original_save = scratch.save
    items = [f"{template} {generate_text(n, 20)}" for n in range(40)]
    texts = [
        *(f"{generate_text(100 + n, 30)} {template}" for n in range(50)),
        f"{generate_text(200, 30)} {items[7]}",
    ]

    def spy_save(df, **metrics):
        saved_tables.append(original_save(df, **metrics))
        return saved_tables[-1]

    monkeypatch.setattr(scratch, "save", spy_save)
    leaks_df = find_leaks(make_docs_df(spark, texts), make_benchmark_df(spark, items))
    assert collect_by_doc_id(leaks_df, "leaks") == [[]] * 50 + [
        [{"item_id": 7, "containment": 1.0}]
    ]
    assert [
        table.count
        for table in saved_tables
        if table.rows.columns == ["digest", "item"]
    ] == [1]


def test_only_contaminated_rows_are_dropped(spark):
    docs = make_docs_df(spark, [BENCHMARK_ITEMS[5], BENCHMARK_ITEMS[6], None])
    assert collect_by_doc_id(
        drop_contaminated(docs, make_benchmark_df(spark, [BENCHMARK_ITEMS[5]])), "text"
    ) == [BENCHMARK_ITEMS[6], None]
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 3


def test_decontamination_query_on_sample_data(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    expected = brute_force.find_contamination(
        read_sample_table(sample_dir)["text"],
        read_sample_table(sample_dir, "benchmark")["text"],
        5,
        "0.8",
    )
    result = collect_by_doc_id(
        benchmark_decontamination(spark, str(sample_dir)), "contaminated", "leaks"
    )
    assert any(expected) and result == [(bool(leaks), leaks) for leaks in expected]
