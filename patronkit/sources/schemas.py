"""Source table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

_ORDER_FIELDS = (
    "id bigint, customer_id bigint, guest_id bigint, status string, deleted_at timestamp_ntz, "
    "promoter_id bigint, payment decimal(18,2), created_at timestamp_ntz"
)

# For readers that cannot infer a schema: streams, JSON and logs that are still empty.
SCHEMAS = {
    "shop_customers": (
        "seq bigint, id bigint, guest_id bigint, first_name string, last_name string, "
        "email string, mobile string, tpps string, created_at timestamp_ntz, locale string, "
        "note string"
    ),
    "shop_orders": _ORDER_FIELDS,
    "order_changes": f"change_id bigint, op string, changed_at timestamp_ntz, {_ORDER_FIELDS}",
    "profile_feed": "line_id bigint, received_at timestamp_ntz, body string",
    "outbox_entries": (
        "entry_id bigint, profile_key string, payload string, payload_hash string, "
        "staged_at timestamp_ntz"
    ),
    "delivery_receipts": (
        "receipt_id bigint, profile_key string, payload_hash string, attempt int, ok boolean, "
        "error string, sent_at timestamp_ntz"
    ),
}

_COMPATIBLE_TYPES = {
    "an id": (IntegralType, StringType),
    "text": (StringType,),
    "an amount": (NumericType, StringType),
    "JSON": (StringType, MapType, StructType, VariantType),
    "a name or a list of names": (StringType, ArrayType),
}

# Columns the profile build requires from each shop table. Other columns are optional, and the
# name of the order id column in order_details is configurable.
REQUIRED_COLUMNS = {
    "shop_customers": {
        "id": "an id",
        "guest_id": "an id",
        "first_name": "text",
        "last_name": "text",
        "email": "text",
        "mobile": "text",
        "tpps": "JSON",
    },
    "shop_orders": {
        "id": "an id",
        "customer_id": "an id",
        "guest_id": "an id",
        "status": "text",
        "promoter_id": "an id",
        "payment": "an amount",
    },
    "order_details": {"project_id": "an id", "project_slug": "text"},
    "project_categories": {"project_id": "an id", "category_id": "an id"},
    "categories": {"id": "an id", "slug": "text"},
    "promoters": {"id": "an id", "username": "a name or a list of names"},
}
SHOP_TABLES = tuple(REQUIRED_COLUMNS)
BACKLOG_TABLES = ("outbox_entries", "delivery_receipts")


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def validate_schema(df: DataFrame, table: str, *extra_id_columns: str) -> DataFrame:
    """Return `df` if it is valid for `table`; otherwise raise `SchemaError` listing all errors."""
    column_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for column, logical_type in (
        REQUIRED_COLUMNS[table] | dict.fromkeys(extra_id_columns, "an id")
    ).items():
        if column not in column_types:
            errors.append(f"{column} is missing")
        elif not isinstance(column_types[column], _COMPATIBLE_TYPES[logical_type]):
            errors.append(
                f"{column} must be {logical_type}, not {column_types[column].simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df
