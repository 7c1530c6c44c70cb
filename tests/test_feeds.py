"""Tests for reading source feed files."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from starmart.schemas import FEEDS, STG_SALES
from starmart.sources.feeds import FORMAT_OPTIONS, read_feed, read_staged_sales
from tests.building import (
    contents,
    make_df,
    collect_sorted,
    get_physical_plan,
    make_staged_sale,
)

# Synthetic values that exercise the readers' null handling, quoting, escaping and encoding.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    'a,"b"',
    "\\",
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "null",
    "#",
    "ケイト😀",
]


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_round_trip_preserves_edge_case_values(spark, tmp_path, file_format):
    rows = [
        make_staged_sale(seq, text, payment_method=text, tax_amount="-999999999999.90")
        for seq, text in enumerate(EDGE_CASE_STRINGS)
    ]
    source_df = make_df(spark, STG_SALES, [*rows, {"ingest_seq": 99}])
    source_df.write.save(
        str(tmp_path / "feed"), file_format, **FORMAT_OPTIONS[file_format]
    )
    assert contents(
        read_feed(spark, STG_SALES, str(tmp_path / "feed"), file_format)
    ) == contents(source_df)


@pytest.mark.parametrize("file_format", ["csv", "json"])
@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_round_trip_preserves_every_feed(
    spark, odd_folder, tmp_path, feed, file_format
):
    source_df = read_feed(spark, feed, f"{odd_folder}/{feed.name}.parquet")
    source_df.write.save(
        str(tmp_path / "feed"), file_format, **FORMAT_OPTIONS[file_format]
    )
    assert contents(
        read_feed(spark, feed, str(tmp_path / "feed"), file_format)
    ) == contents(source_df)


def test_date_range_filter_is_inclusive_and_pushed_down(spark, folder_of):
    days = ["2025-02-28", "2025-03-01", "2025-03-31", "2025-04-01", None]
    folder = folder_of(
        stg_sales_raw=[
            make_staged_sale(seq, "T", order_date=day) for seq, day in enumerate(days)
        ]
    )
    path = f"{folder}/stg_sales_raw.parquet"
    march_df = read_staged_sales(
        spark, path, "parquet", date(2025, 3, 1), date(2025, 3, 31)
    )
    assert collect_sorted(march_df, "ingest_seq") == [(1,), (2,)]
    assert "GreaterThanOrEqual(order_date,2025-03-01)" in get_physical_plan(march_df)
    with pytest.raises(ValueError):
        read_staged_sales(spark, path, "parquet", date(2025, 3, 31), date(2025, 3, 1))


def test_reads_csv_with_crlf_line_endings(spark, tmp_path):
    lines = [
        ",".join(STG_SALES.columns),
        "1,T1,2025-03-01,C1,P1,L1,2,1.50,,,3.00,O1,cash",
        "",
    ]
    (tmp_path / "sales.csv").write_bytes("\r\n".join(lines).encode())
    assert collect_sorted(
        read_feed(spark, STG_SALES, str(tmp_path), "csv"), "quantity", "payment_method"
    ) == [(2, "cash")]


def test_read_fails_on_malformed_record(spark, tmp_path):
    # A synthetic, deliberately malformed record.
    (tmp_path / "sales.json").write_text('{"ingest_seq": 1, "quantity": "many"}\n')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_feed(spark, STG_SALES, str(tmp_path), "json").collect()
