"""The shop's order statuses. They are always matched exactly, including case and whitespace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from patronkit.functions.values import ColumnOrName, as_column

# Statuses that have a counter in the CRM, in lifecycle order.
STATUS_BUCKETS = (
    "pending",
    "pending_deleted",
    "paid",
    "waiting_for_delivery",
    "waiting_for_delivery_unpaid",
    "delivered",
    "waiting_for_pickup",
    "waiting_for_pickup_unpaid",
    "completed",
    "closed",
    "refund_pending",
    "refunded",
    "refund_failed",
)
# Statuses in which payment has been received.
PAYABLE_STATUSES = (
    "paid",
    "waiting_for_delivery",
    "delivered",
    "waiting_for_pickup",
    "completed",
)
# Statuses in which the buyer has requested a refund.
REFUND_STATUSES = ("refund_pending", "refunded", "refund_failed")

COUNTER_PREFIX = "status_num_"


def is_payable(statuses: Sequence[str] = PAYABLE_STATUSES) -> Column:
    """Return whether an order's status is in `statuses`; never null."""
    status = col("status")
    return status.isNotNull() & status.isin(*statuses)


def is_refund() -> Column:
    """Return whether a refund was requested for an order; never null."""
    status = col("status")
    return status.isNotNull() & status.isin(*REFUND_STATUSES)


def is_abandoned(deleted_at: ColumnOrName = "deleted_at") -> Column:
    """Return whether an order was soft-deleted while still pending; never null."""
    return col("status").eqNullSafe("pending") & as_column(deleted_at).isNotNull()


def status_bucket(deleted_at: ColumnOrName = "deleted_at") -> Column:
    """Return an order's status, mapping abandoned orders to 'pending_deleted'."""
    return when(is_abandoned(deleted_at), "pending_deleted").otherwise(col("status"))


def status_label() -> Column:
    """Return `status_bucket` as a report label, with '(null)' for a missing status."""
    return coalesce(status_bucket(), lit("(null)"))
