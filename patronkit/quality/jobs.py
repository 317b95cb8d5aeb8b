"""Jobs that report on the quality of the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronkit.profiles.build import build_profiles
from patronkit.quality import audits
from patronkit.quality.integrity import build_integrity_report
from patronkit.sources.shop import read_shop, read_table, read_tables
from patronkit.storage.tables import Table
from patronkit.storage.workspace import resolve_output_folder


def source_integrity_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish counts of missing keys, orphaned rows and invalid values that would affect profiles."""
    report_table = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/integrity_report"
    )
    return report_table.publish(build_integrity_report(read_shop(spark, data_dir)))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the shop's payable revenue with the totals sent to the CRM."""
    tables = read_tables(spark, data_dir, "shop_orders", "shop_customers", "promoters")
    return audits.reconcile_payments(*tables)


def guest_alias_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List guest ids shared by multiple profiles, with the selected profile and affected orders."""
    return audits.find_alias_conflicts(
        *read_tables(spark, data_dir, "shop_customers", "shop_orders")
    )


def project_slug_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find projects whose slugs would split, merge or break CRM segments built on tag strings."""
    return audits.audit_project_slugs(read_table(spark, data_dir, "order_details"))


def oversized_tag_audit(
    spark: SparkSession, data_dir: str, max_length: int = 255
) -> DataFrame:
    """Find tag strings that a CRM with an attribute length limit would reject or truncate."""
    return audits.find_oversized_tags(
        build_profiles(read_shop(spark, data_dir)).profiles, max_length
    )


def contact_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profiles reachable by email, phone, both or neither, by kind and locale."""
    return audits.summarize_reachability(read_table(spark, data_dir, "shop_customers"))
