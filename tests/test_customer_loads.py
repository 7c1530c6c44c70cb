"""Tests for customer SCD2 history, corrections, lifetime values and auditing, with hand-computed expected results."""

import json
from dataclasses import replace
from datetime import timedelta

import pytest

from starmart import Run
from starmart import schemas as t
from starmart.loads import audit
from starmart.loads.customer_history import (
    STATUS_INSERTED,
    STATUS_NO_CHANGES,
    STATUS_SKIPPED,
    DEFAULT_RULES,
    STATUS_UPDATED,
    Scd2Rules,
    apply_customer_changes,
)
from starmart.loads.customers import (
    correct_customers,
    refresh_lifetime_values,
    register_customers,
)
from starmart.loads.records import DuplicateIngestSeqError
from tests.building import (
    RUN,
    make_customer_change,
    contents,
    customer,
    make_df,
    collect_sorted,
    make_sale,
)

NOW = RUN.now.timestamp()


@pytest.fixture
def shop(warehouse_of):
    current_customer = customer(
        1, segment="Retail", country="Utopia", lifetime_value=70, version=3
    )
    return warehouse_of(dim_customer=[current_customer, customer(5, is_current=False)])


def make_changes_df(warehouse, *rows):
    return make_df(warehouse.spark, t.STG_CUSTOMER_CHANGES, rows)


def apply_changes(warehouse, *rows, rules=DEFAULT_RULES):
    return warehouse.run(
        apply_customer_changes, make_changes_df(warehouse, *rows), RUN, rules
    )


def collect_customer_versions(warehouse, *columns):
    return collect_sorted(
        warehouse.read(t.DIM_CUSTOMER).where("customer_key != 5"),
        "customer_key",
        *columns
    )


def collect_change_statuses(warehouse):
    return [
        status
        for _, status in collect_sorted(
            warehouse.read(t.CUSTOMER_CHANGE_LOG), "ingest_seq", "status"
        )
    ]


def test_change_expires_current_version_and_inserts_one_without_untracked_attributes(
    shop,
):
    counts = apply_changes(shop, make_customer_change(1, "c1 ", segment="Trade"))
    assert counts == {"changes": 1, "updated": 1, "admitted": 0, "passed_over": 0}
    assert collect_customer_versions(
        shop,
        "customer_id",
        "version",
        "is_current",
        "expiry_date",
        "country",
        "lifetime_value",
    ) == [
        (1, "C1", 3, False, RUN.today, "Utopia", 70),
        (6, "C1", 4, True, None, None, 0),
    ]
    assert collect_customer_versions(
        shop, "unix_seconds(created_at)", "unix_seconds(updated_at)"
    ) == [(1, None, NOW), (6, NOW, NOW)]

    inserted, updated = shop.read(t.AUDIT_LOG).orderBy("operation").collect()
    assert (inserted.old_values, inserted.record_id, inserted.user_name) == (
        None,
        "C1",
        "tester",
    )
    assert json.loads(inserted.new_values) == {
        "name": "Name 1",
        "email": None,
        "segment": "Trade",
    }
    assert json.loads(updated.old_values) == {
        "name": "Name 1",
        "email": None,
        "segment": "Retail",
    }
    assert updated.new_values == updated.old_values


def test_spelling_variants_nulls_unmatched_ids_and_invalid_rows_leave_dimension_unchanged(
    shop,
):
    rows_before = contents(shop.read(t.DIM_CUSTOMER))
    # The email address is synthetic.
    noop_changes = [
        make_customer_change(1, name="NÄME 1 "),
        make_customer_change(2, email="new@shop.example"),
        make_customer_change(3, "C5"),
        make_customer_change(4, "C9"),
    ]
    apply_changes(
        shop,
        *noop_changes,
        make_customer_change(5, name=None, segment="Trade"),
        make_customer_change(6, segment="x" * 51)
    )
    assert (
        collect_change_statuses(shop) == [STATUS_NO_CHANGES] * 4 + [STATUS_SKIPPED] * 2
    )
    assert contents(shop.read(t.DIM_CUSTOMER)) == rows_before
    assert shop.read(t.AUDIT_LOG).isEmpty()


def test_ignored_change_does_not_become_comparison_baseline(shop):
    apply_changes(
        shop,
        make_customer_change(1),
        make_customer_change(2, segment="RETAIL"),
        make_customer_change(3),
        make_customer_change(4, segment="Trade"),
    )
    assert collect_customer_versions(shop, "segment") == [(1, "Retail"), (6, "Trade")]


def test_replaying_changes_is_idempotent(shop):
    change_and_revert = [
        make_customer_change(1, segment="Trade"),
        make_customer_change(2, segment="Retail"),
    ]
    apply_changes(shop, *change_and_revert)
    counts = apply_changes(
        shop, *change_and_revert, make_customer_change(3, segment="Staff")
    )
    assert counts == {"changes": 1, "updated": 1, "admitted": 0, "passed_over": 2}
    assert collect_customer_versions(shop, "version", "is_current") == [
        (1, 3, False),
        (6, 4, False),
        (7, 5, False),
        (8, 6, True),
    ]
    assert shop.read(t.AUDIT_LOG).select("audit_id").distinct().count() == 6


def test_reusing_ingest_seq_for_another_customer_raises(shop):
    apply_changes(shop, make_customer_change(1, segment="Trade"))
    with pytest.raises(DuplicateIngestSeqError, match="ingest_seq 1 "):
        apply_changes(
            shop,
            make_customer_change(1, "C5"),
            make_customer_change(2, segment="Staff"),
        )
    assert collect_change_statuses(shop) == [STATUS_UPDATED]


def test_audit_user_defaults_to_spark_user(spark, shop):
    shop.run(refresh_lifetime_values, Run.starting_now())
    assert collect_sorted(shop.read(t.AUDIT_LOG), "user_name") == [
        (spark.sparkContext.sparkUser(),)
    ]


def test_null_safe_rules_detect_change_to_null(shop):
    apply_changes(
        shop,
        make_customer_change(1),
        make_customer_change(2),
        make_customer_change(3, segment=""),
        rules=Scd2Rules(null_safe=True),
    )
    assert collect_customer_versions(shop, "segment") == [
        (1, "Retail"),
        (6, None),
        (7, ""),
    ]


def test_carry_forward_preserves_untracked_attributes(shop):
    apply_changes(
        shop,
        make_customer_change(1, segment="Trade"),
        rules=Scd2Rules(carry_forward=True),
    )
    assert collect_customer_versions(shop, "country", "lifetime_value") == [
        (1, "Utopia", 70),
        (6, "Utopia", 70),
    ]


def test_admit_new_inserts_only_customers_with_no_existing_version(shop):
    rows = [
        make_customer_change(1, "c9"),
        make_customer_change(2, "C9", name="Other"),
        make_customer_change(3, "C5"),
    ]
    counts = apply_changes(shop, *rows, rules=Scd2Rules(admit_new=True))
    assert counts == {"changes": 3, "updated": 1, "admitted": 1, "passed_over": 0}
    assert collect_customer_versions(shop, "customer_id", "version", "is_current")[
        1:
    ] == [(6, "c9", 1, False), (7, "c9", 2, True)]
    assert collect_change_statuses(shop) == [
        STATUS_INSERTED,
        STATUS_UPDATED,
        STATUS_NO_CHANGES,
    ]


def test_registration_advances_updated_at_only_when_exact_values_differ(shop):
    earlier_run = replace(RUN, now=RUN.now - timedelta(hours=1))
    changes_df = make_changes_df(
        shop,
        make_customer_change(1, "C8"),
        make_customer_change(2, "c8"),
        make_customer_change(3, "C9"),
        make_customer_change(4, "C9", name="name 1"),
        make_customer_change(5),
    )
    assert shop.run(register_customers, changes_df, earlier_run, updated=RUN) == {
        "registered": 2
    }
    assert shop.run(register_customers, changes_df, earlier_run, updated=RUN) == {
        "registered": 0
    }
    assert collect_customer_versions(shop, "customer_id", "unix_seconds(updated_at)")[
        1:
    ] == [(6, "C8", NOW - 3600), (7, "C9", NOW)]
    audit_rows = collect_sorted(
        shop.read(t.AUDIT_LOG), "operation", "unix_seconds(timestamp)"
    )
    assert audit_rows == [("INSERT", NOW - 3600)] * 2 + [("UPDATE", NOW)] * 2


def test_corrections_overwrite_every_current_row_and_chain_their_audit_records(
    warehouse_of,
):
    rows = [
        customer(1, segment="A", city="Old"),
        customer(2, "C1", version=2),
        customer(3, "C1", is_current=None),
    ]
    warehouse = warehouse_of(dim_customer=rows)
    counts = warehouse.run(
        correct_customers,
        make_changes_df(
            warehouse,
            make_customer_change(2, city="New"),
            make_customer_change(1, segment="B"),
        ),
        RUN,
    )
    assert counts == {"customers_updated": 2, "audit_records": 4}
    assert collect_customer_versions(warehouse, "name", "segment", "city") == [
        (1, "Name 1", None, "Old"),
        (2, "Name 1", None, None),
        (3, "Name 3", None, None),
    ]
    audit_df = audit.unpack_audit_values(warehouse.read(t.AUDIT_LOG))
    audit_rows = collect_sorted(
        audit_df, "customer_key", "ingest_seq", "old_segment", "new_segment"
    )
    assert audit_rows == [
        (1, 1, "A", "B"),
        (1, 2, "B", None),
        (2, 1, None, "B"),
        (2, 2, "B", None),
    ]


def test_repeated_lifetime_value_refresh_updates_nothing_but_is_audited(warehouse_of):
    warehouse = warehouse_of(
        dim_customer=[
            customer(1, lifetime_value=10),
            customer(2),
            customer(3, "C1", is_current=False),
        ],
        fact_sales=[make_sale(1), make_sale(2, customer_key=3)],
    )
    assert warehouse.run(refresh_lifetime_values, RUN) == {
        "customers_updated": 1,
        "audit_records": 2,
    }
    initial_audit_rows = contents(warehouse.read(t.AUDIT_LOG))
    assert warehouse.run(refresh_lifetime_values, RUN) == {
        "customers_updated": 0,
        "audit_records": 2,
    }
    refreshed_rows = collect_customer_versions(
        warehouse, "lifetime_value", "unix_seconds(updated_at)"
    )
    assert refreshed_rows == [(1, 10, None), (2, 0, NOW), (3, None, None)]
    assert initial_audit_rows < contents(warehouse.read(t.AUDIT_LOG))
