"""Tests for the profile build, using a dataset small enough to verify by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, from_json, lit, nullif

from patronkit.catalog import JOBS
from patronkit.equivalent_sql import get_equivalent_sql
from patronkit.learning.refunds import build_order_features
from patronkit.operators.combining import union_by_name
from patronkit.profiles import jobs
from patronkit.profiles.build import build_profiles
from patronkit.profiles.customers import build_base_profiles, flatten_profiles
from patronkit.profiles.identity import OrphanOrdersError, match_on_either_id
from patronkit.profiles.metrics import status_counter_names
from patronkit.profiles.settings import CONSUMED_FIELDS, ProfileSettings
from patronkit.sources.shop import read_shop
from patronkit.storage.tables import Table, TableGroup
from patronkit.storage.workspace import materialize
from tests.awkward_shop import write_tables
from tests.support import (
    assert_matches_sql,
    bag,
    index_by_key,
    large_table_routes,
    physical_plan,
    rows_scanned,
    capture_scans,
)

DELETED_AT = datetime(2024, 1, 1)


def customer(seq, account, guest, first_name, last_name, mobile=None, logins=None):
    return (
        seq,
        account,
        guest,
        first_name,
        last_name,
        None,
        mobile,
        logins,
        DELETED_AT,
        "en",
        None,
    )


def order(order_id, account, guest, status, promoter_id, payment, deleted_at=None):
    amount = payment and Decimal(payment)
    return order_id, account, guest, status, deleted_at, promoter_id, amount, None


# All names and phone numbers are synthetic.
EXAMPLE_TABLES = {
    "shop_customers": [
        customer(1, 1, 10, "Ann", "Lee", "0555", '{"wechat":"w"}'),
        customer(2, 2, None, "Bo", "", "", "{}"),
        customer(3, None, 30, "Old", "Row", "0777"),
        customer(4, None, 30, None, "Cho", None, '{"qq":{}}'),
        customer(5, 5, 50, None, None),
        customer(6, 6, 50, "Dee", None),
        customer(7, 0, None, "No", "Key"),
    ],
    "shop_orders": [
        order(101, 1, None, "paid", 1, "10.90"),
        order(102, None, 10, "completed", 2, "5.90", DELETED_AT),
        order(103, 1, 30, "paid", None, "99.00"),
        order(104, 2, None, "pending", 3, "7.00", DELETED_AT),
        order(105, 2, None, "pending", 1, None),
        order(106, None, 30, "paid", 3, None),
        order(107, None, 30, "drawing", 1, "4.00"),
        order(108, None, 50, "delivered", 4, "20.50"),
        order(109, 99, 10, "paid", 1, "1.00"),
        order(110, None, None, "paid", 1, "1.00"),
    ],
    "order_details": [
        (101, 1, "tennis"),
        (101, 2, "jazz"),
        (102, 2, "jazz"),
        (106, 3, "talk"),
        (108, 1, "tennis"),
    ],
    "project_categories": [(1, 1), (2, 2), (2, 3)],
    "categories": [(1, "sport"), (2, "music"), (3, "festival")],
    "promoters": [
        (1, "Web", None),
        (2, "WEB", None),
        (3, "App", None),
        (4, None, None),
    ],
}
PROFILE_KEYS = ("uid1", "uid2", "gid30", "uid5", "uid6")


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), EXAMPLE_TABLES)


@pytest.fixture
def shop(spark, example_dir):
    return read_shop(spark, example_dir)


def collect_profile_columns(profiles) -> dict[str, list]:
    rows = index_by_key(flatten_profiles(profiles))
    assert rows.keys() == set(PROFILE_KEYS)
    return {
        name: [rows[key][name] for key in PROFILE_KEYS]
        for name in flatten_profiles(profiles).columns
    }


def test_build_profiles_returns_expected_fields(shop):
    assert collect_profile_columns(build_profiles(shop).profiles) == {
        **dict.fromkeys(status_counter_names(), [0] * 5),
        **dict.fromkeys(["email", "created_at", "note"], [None] * 5),
        "profile_key": list(PROFILE_KEYS),
        "locale": ["en"] * 5,
        "user_id": ["1", "2", None, "5", "6"],
        "guest_id": ["10", None, "30", "50", "50"],
        "name": ["Ann Lee", "Bo", "Cho", "", "Dee"],
        "phone": ["0555", None, None, None, None],
        "is_from_guest": [True, False, True, True, True],
        "is_oauth_wechat": [True, False, False, False, False],
        "is_oauth_qq": [False, False, True, False, False],
        "num_orders": [3, 2, 2, 0, 1],
        "total_payment": [15, 0, None, 0, 20],
        "project_slug_string": [",jazz,tennis,,", "", ",talk,,", "", ",tennis,"],
        "category_slug_string": [",festival,music,sport,,", "", "", "", ",sport,"],
        "promoter_username_string": [",web,", ",app,web,", ",app,web,", "", ""],
        "status_num_paid": [1, 0, 1, 0, 0],
        "status_num_completed": [1, 0, 0, 0, 0],
        "status_num_pending": [0, 1, 0, 0, 0],
        "status_num_pending_deleted": [0, 1, 0, 0, 0],
        "status_num_delivered": [0, 0, 0, 0, 1],
    }


def test_job_writes_nested_profiles_and_orphans(spark, example_dir, out):
    jobs.customer_profiles(spark, example_dir, out)
    outputs = TableGroup(spark, f"{out}/profile_build").read("profiles", "orphans")
    assert index_by_key(outputs["profiles"])["uid1"].custom_attributes.num_orders == 3
    assert not set(CONSUMED_FIELDS) & set(outputs["profiles"].columns)
    assert bag(outputs["orphans"]) == bag(
        [(109, 99, 10, "uid99", "unknown_customer"), (110, None, None, None, "no_ids")]
    )


def test_build_profiles_with_exact_settings(shop):
    fields = collect_profile_columns(build_profiles(shop, jobs.EXACT_SETTINGS).profiles)
    assert fields["total_payment"] == [Decimal("115.80"), 0, 0, 0, Decimal("20.50")]
    assert fields["bad_payments"] == fields["status_num_drawing"] == [0, 0, 1, 0, 0]
    assert fields["project_slug_string"][:3] == [",jazz,tennis,", "", ",talk,"]


def test_payable_statuses_and_dropped_fields_are_configurable(shop):
    settings = ProfileSettings(
        payable_statuses=("drawing",), drop_fields=("note", "no_such_field")
    )
    extended_shop = replace(
        shop, customers=shop.customers.withColumn("club.tier", lit("gold"))
    )
    profiles = build_profiles(extended_shop, settings).profiles
    assert "note" not in profiles.columns
    row = index_by_key(profiles)["gid30"]
    assert (row["club.tier"], row.last_name) == ("gold", "Cho")
    assert row.custom_attributes.total_payment == 4


def test_build_profiles_supports_schema_variations(shop):
    logins = from_json("tpps", "map<string,string>")
    string_cols = {
        name: col(name).cast("string")
        for name in ("guest_id", "customer_id", "payment")
    }
    modified_shop = replace(
        shop,
        customers=shop.customers.withColumns(
            {"tpps": logins, "guest_id": string_cols["guest_id"]}
        ),
        orders=shop.orders.withColumns(string_cols).drop("deleted_at"),
        details=shop.details.withColumnRenamed("id", "order_id"),
        promoters=shop.promoters.withColumn("username", array("username")),
    )
    settings = ProfileSettings(detail_order_column="order_id")
    fields = collect_profile_columns(build_profiles(modified_shop, settings).profiles)
    assert fields["total_payment"] == [15, 0, None, 0, 20]
    assert fields["is_oauth_wechat"] == [True, False, False, False, False]
    assert fields["status_num_pending"] == [0, 2, 0, 0, 0]
    assert fields["project_slug_string"][0] == ",jazz,tennis,,"
    assert fields["promoter_username_string"][0] == ",WEB,Web,"


def test_deduplication_is_deterministic_without_seq_column(shop):
    no_seq_df = shop.customers.withColumn("edited", -col("seq")).drop("seq")
    profiles = build_base_profiles(no_seq_df, ProfileSettings(order_by=("edited",)))
    assert index_by_key(profiles)["gid30"].name == "Old Row"
    assert bag(build_base_profiles(no_seq_df)) == bag(
        build_base_profiles(no_seq_df.repartition(5))
    )


def test_exact_settings_read_only_three_tables(spark, example_dir, tmp_path):
    for table in jobs.EXACT_SETTINGS.tables():
        (tmp_path / f"{table}.parquet").symlink_to(f"{example_dir}/{table}.parquet")
    assert len(list(tmp_path.iterdir())) == 3
    job = jobs.profiles_with_exact_totals
    assert_matches_sql(job(spark, str(tmp_path)), get_equivalent_sql(job), example_dir)


def test_deduplicating_jobs_do_not_require_seq_column(spark, awkward_dir, tmp_path):
    customers = read_shop(spark, awkward_dir).customers
    customers.drop("seq").write.parquet(str(tmp_path / "shop_customers.parquet"))
    for table in ("shop_orders", "crm_users"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{awkward_dir}/{table}.parquet")
    for name in (
        "guest_aliases",
        "resolve_identity",
        "profile_upsert",
        "guest_alias_conflicts",
    ):
        rows = JOBS[name](spark, str(tmp_path)).collect()
        assert len(rows) == JOBS[name](spark, awkward_dir).count()


def test_large_order_table_scan_count_is_bounded(
    spark, awkward_dir, as_on_large_tables
):
    shop = read_shop(spark, awkward_dir)
    with capture_scans("shop_orders") as scans:
        for df in build_profiles(shop):
            materialize(df)
    assert 0 < len(scans) <= 4
    with capture_scans("shop_orders") as scans:
        materialize(match_on_either_id(shop.orders, shop.customers))
    assert 0 < len(scans) <= 3
    with capture_scans("shop_orders") as scans:
        materialize(build_order_features(shop.orders, DELETED_AT))
    assert 0 < len(scans) <= 3


def test_details_without_hot_keys_are_joined_in_one_scan(spark, shop, out):
    expected = bag(build_profiles(shop).profiles)
    unmatched_details = spark.range(1000, 9000).select(
        nullif("id", lit(1000)).alias("id")
    )
    union_by_name([shop.details, shop.details, unmatched_details]).write.parquet(
        f"{out}/tickets"
    )
    with large_table_routes(spark):
        profiles, _ = build_profiles(
            replace(shop, details=spark.read.parquet(f"{out}/tickets"))
        )
        # Allow one extra scan, which counts the tickets per project.
        assert len(rows_scanned(profiles, "/tickets/")) <= 2
        assert bag(profiles) == expected


def test_strict_settings_fail_on_orphans(spark, shop, example_dir, out):
    strict_settings = ProfileSettings(fail_on_orphans=True)
    with pytest.raises(OrphanOrdersError, match="2 orders"):
        build_profiles(shop, strict_settings)
    with pytest.raises(OrphanOrdersError, match="order 109"):
        jobs.orphan_orders(spark, example_dir, out, strict_settings)
    assert Table(spark, f"{out}/orphan_orders").read().count() == 2
    valid_shop = replace(shop, orders=shop.orders.where("id < 109"))
    assert build_profiles(valid_shop, strict_settings).orphans.isEmpty()


def test_duplicate_details_and_links_do_not_affect_profiles(shop):
    shop_with_duplicates = replace(
        shop,
        details=shop.details.union(shop.details),
        links=shop.links.union(shop.links),
    )
    assert bag(build_profiles(shop_with_duplicates).profiles) == bag(
        build_profiles(shop).profiles
    )


def test_every_order_is_counted_or_rejected_exactly_once(spark, awkward_dir):
    edge_case_shop = read_shop(spark, awkward_dir)
    profiles, orphans = build_profiles(edge_case_shop)
    rows = flatten_profiles(profiles).collect()
    assert (
        sum(row.num_orders for row in rows) + orphans.count()
        == edge_case_shop.orders.count()
    )
    assert all(
        sum(row[name] for name in status_counter_names()) <= row.num_orders
        for row in rows
    )


def test_large_table_plan_has_no_bottlenecks(shop, as_on_large_tables):
    plan = physical_plan(build_profiles(shop).profiles)
    for bottleneck in ("NestedLoop", "CartesianProduct", "Python", "SinglePartition"):
        assert bottleneck not in plan
    wide_scans = [
        line for line in plan.splitlines() if "FileScan" in line and "note#" in line
    ]
    assert len(wide_scans) == 1
