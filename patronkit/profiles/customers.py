"""Build base profiles from customer rows.

A customer may appear in the export many times. Deduplication keeps the entire row with the highest
`seq`. If the table has no such column, `with_export_order` adds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, explode, lit, struct, xxhash64
from pyspark.sql.types import StringType

from patronkit.functions.contacts import full_name
from patronkit.functions.json_values import (
    json_is_truthy,
    parse_json_object,
    to_lossless_json,
)
from patronkit.functions.keys import is_from_guest, profile_key
from patronkit.functions.values import alias_columns, null_if_empty
from patronkit.operators.ranking import latest_per_key
from patronkit.operators.sequences import NextValue, PreviousValue, PrecedingSum, scan
from patronkit.profiles.settings import DEFAULT_SETTINGS, ProfileSettings
from patronkit.sources.schemas import validate_schema
from patronkit.storage.workspace import materialize

CONTACT_COLUMNS = ("first_name", "last_name", "email", "mobile")


def with_export_order(customers: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Ensure that the rows have a `seq` column for ranking.

    An existing `seq` is kept unless `order_by` is given. A generated one breaks ties by the ids and
    then by a hash of the row, so the ranking never depends on how the table was read.
    """
    if "seq" in customers.columns and not order_by:
        return customers
    sort_keys = [
        *map(col, [*order_by, "id", "guest_id"]),
        xxhash64(to_lossless_json(struct("*"))),
    ]
    return customers.withColumn(
        "seq",
        struct(*(sort_key.alias(f"rank_{i}") for i, sort_key in enumerate(sort_keys))),
    )


def with_profile_key(customers: DataFrame) -> DataFrame:
    """Add `profile_key`, which is null for a row with neither `id` nor `guest_id`."""
    return customers.withColumn("profile_key", profile_key("id", "guest_id"))


def keyed_customers(customers: DataFrame) -> DataFrame:
    """Return all rows with a non-null `profile_key`, including superseded rows."""
    return with_profile_key(customers).where(col("profile_key").isNotNull())


def get_latest_customers(customers: DataFrame) -> DataFrame:
    """Return the latest row for each `profile_key`."""
    return latest_per_key(
        keyed_customers(with_export_order(customers)), "profile_key", "seq"
    )


def profile_keys(customers: DataFrame) -> DataFrame:
    """Return the distinct non-null profile keys."""
    return keyed_customers(customers).select("profile_key").distinct()


def contact_fields() -> dict[str, Column]:
    """Map customer columns to the CRM's standard fields. No text is trimmed or reformatted."""
    return {
        "user_id": col("id").cast("string"),
        "name": full_name(),
        "email": col("email"),
        "phone": null_if_empty("mobile"),
    }


def guest_fields() -> dict[str, Column]:
    """Return the attributes that link a profile to a guest checkout."""
    return {
        "guest_id": col("guest_id").cast("string"),
        "is_from_guest": is_from_guest(),
    }


def parse_logins(customers: DataFrame) -> Column:
    """Return third-party logins by provider from `tpps`, which may be JSON text or already parsed."""
    is_string = isinstance(customers.schema["tpps"].dataType, StringType)
    return parse_json_object(
        "tpps" if is_string else to_lossless_json("tpps"), customers.sparkSession
    )


def login_flags(logins: Column, providers: Sequence[str]) -> dict[str, Column]:
    """Return a flag per provider that is true if the customer is linked (has a truthy login value)."""
    return {
        f"is_oauth_{provider}": json_is_truthy(logins[provider])
        for provider in providers
    }


def build_base_profiles(
    customers: DataFrame, settings: ProfileSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one profile per key, with its guest id and flags nested in `custom_attributes`.

    `created_at` is set to null because the CRM sets its own.
    """
    ranked_customers = with_export_order(
        validate_schema(customers, "shop_customers"), settings.order_by
    )
    fields = {**contact_fields(), "created_at": lit(None).cast("timestamp_ntz")}
    attributes = {
        **guest_fields(),
        **login_flags(col("_logins"), settings.login_providers),
    }
    derived_columns = {"profile_key", "custom_attributes", *fields}
    passthrough_columns = [
        _quote_identifier(name)
        for name in customers.columns
        if name not in derived_columns
    ]
    return (
        get_latest_customers(ranked_customers)
        .withColumn("_logins", parse_logins(customers))
        .select(
            "profile_key",
            *alias_columns(fields),
            *passthrough_columns,
            struct(*alias_columns(attributes)).alias("custom_attributes"),
        )
        .drop(*settings.drop_fields)
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def short_profiles(customers: DataFrame) -> DataFrame:
    """Build one profile per key with only the standard fields and the nested guest id."""
    attributes = struct(guest_fields()["guest_id"].alias("guest_id"))
    return get_latest_customers(customers).select(
        "profile_key",
        *alias_columns(contact_fields()),
        attributes.alias("custom_attributes"),
    )


def flatten_profiles(profiles: DataFrame) -> DataFrame:
    """Flatten `custom_attributes` into top-level columns."""
    return profiles.select("*", "custom_attributes.*").drop("custom_attributes")


def count_provider_usage(customers: DataFrame) -> DataFrame:
    """For each login provider in the data, count the profiles that list it and those linked to it."""
    logins = explode(parse_logins(customers)).alias("provider", "login")
    return (
        get_latest_customers(customers)
        .select(logins)
        .groupBy("provider")
        .agg(
            count("*").alias("mentioned"),
            count_if(json_is_truthy(col("login"))).alias("linked"),
        )
    )


def build_contact_history(customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 contact history per key, with versions valid from `from_seq` until `to_seq`."""
    contacts = keyed_customers(with_export_order(customers)).select(
        "profile_key", "seq", struct(*CONTACT_COLUMNS).alias("contact")
    )
    with_previous = scan(
        contacts, "profile_key", "seq", before=PreviousValue("contact")
    )
    contact_changes = materialize(
        with_previous.where(~col("contact").eqNullSafe(col("before"))).drop("before")
    )
    versions = scan(
        contact_changes,
        "profile_key",
        "seq",
        earlier=PrecedingSum(lit(1)),
        to_seq=NextValue("seq"),
    )
    return versions.select(
        "profile_key",
        (col("earlier") + 1).cast("int").alias("version_no"),
        "contact.*",
        col("seq").alias("from_seq"),
        "to_seq",
        col("to_seq").isNull().alias("is_current"),
    )
