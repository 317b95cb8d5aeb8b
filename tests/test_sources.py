"""Tests for reading, ingesting and exporting tables."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import array
from pyspark.sql.types import StructType

from patronkit.profiles.customers import parse_logins
from patronkit.sources import jobs
from patronkit.sources.feed import load_profile_files, parse_lines
from patronkit.sources.schemas import SchemaError
from patronkit.sources.shop import write_snapshot, read_shop, read_snapshot, read_table
from patronkit.storage.tables import Table
from tests.support import bag, index_by_key


@pytest.fixture(scope="module")
def shop(spark, awkward_dir):
    return read_shop(spark, awkward_dir, {"promoters": ["id", "username"]})


def assert_same_tables(actual, expected):
    for name, expected_df in expected.tables().items():
        assert actual.tables()[name].dtypes == expected_df.dtypes
        assert bag(actual.tables()[name]) == bag(expected_df)


def test_schema_validation_reports_all_table_errors_up_front(shop):
    invalid_orders = shop.orders.drop("status").withColumn("payment", array("payment"))
    with pytest.raises(
        SchemaError, match="shop_orders: status is missing; payment must be"
    ):
        replace(shop, orders=invalid_orders)


def test_write_snapshot_is_idempotent(spark, shop, out):
    write_snapshot(shop, out)
    write_snapshot(shop, out)
    assert_same_tables(read_snapshot(spark, out), shop)


def test_duplicate_json_keys_are_accepted_in_any_session(spark):
    default_session = spark.newSession()
    assert default_session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    lines = default_session.createDataFrame(
        [('{"user_id":"1","x":{"k":1,"k":2}}',)], ["body"]
    )
    assert parse_lines(lines).first().verdict == "valid"
    customers = spark.newSession().createDataFrame([('{"qq":1,"qq":2}',)], ["tpps"])
    assert customers.select(parse_logins(customers)["qq"].cast("int")).first()[0] == 2


def test_order_export_writes_explicit_nulls_and_overwrites_on_rerun(
    spark, awkward_dir, out
):
    jobs.order_projection(spark, awkward_dir, out)
    num_exported = jobs.order_projection(spark, awkward_dir, out).count()
    lines = Table(spark, f"{out}/order_export", "text").read().collect()
    assert len(lines) == num_exported
    assert {tuple(json.loads(line.value)) for line in lines} == {
        jobs.EXPORTED_ORDER_COLUMNS
    }


def test_customer_json_batches_round_trip(spark, data_dir, out):
    batches = sorted(jobs.rows_to_json(spark, data_dir, out).collect())
    parsed_rows = []
    for batch in batches:
        rows = json.loads(batch.body)
        assert (len(rows), rows[0]["seq"], rows[-1]["seq"]) == batch[1:4]
        assert {row["seq"] // 1000 for row in rows} == {batch.batch_no}
        parsed_rows += rows
    for row in parsed_rows:
        row["created_at"] = row["created_at"] and datetime.fromisoformat(
            row["created_at"]
        )
    customers = read_table(spark, data_dir, "shop_customers").orderBy("seq")
    assert parsed_rows == [row.asDict() for row in customers.collect()]
    lines = Table(spark, f"{out}/customer_batches", "text").read()
    assert bag(lines) == bag((batch.body,) for batch in batches)


def test_profile_files_are_split_into_profiles_and_quarantine(spark, tmp_path, out):
    # Synthetic profiles and deliberately invalid lines.
    valid_line = '{"user_id":7,"name":"","email":5,"custom_attributes":{"purchase_times":" 3 times"}}'
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "a.json").write_text(
        f'{valid_line}\n\n  \n{{"user_id":""}}\n'
    )
    (tmp_path / "lines" / "b.json").write_text('{"user_id":"8"\n')
    profiles, quarantine = load_profile_files(spark, str(tmp_path / "lines"), out)
    assert tuple(index_by_key(profiles)["uid7"]) == (
        "uid7",
        "7",
        "",
        None,
        None,
        (None, 3),
    )
    expected_quarantine = [
        ('{"user_id":""}', "no_user_id"),
        ('{"user_id":"8"', "malformed"),
    ]
    assert bag(quarantine) == bag(expected_quarantine)
