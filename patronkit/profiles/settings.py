"""Configuration for the profile build."""

from __future__ import annotations

from dataclasses import dataclass

from patronkit.functions.statuses import PAYABLE_STATUSES, STATUS_BUCKETS

# Source customer columns that the CRM does not need once the profile fields are derived.
CONSUMED_FIELDS = ("id", "guest_id", "first_name", "last_name", "mobile", "tpps", "seq")


@dataclass(frozen=True)
class ProfileSettings:
    """Settings for the profile build.

    Attributes:
        payable_statuses: Statuses whose payments are included in `total_payment`.
        status_buckets: Statuses that get a `status_num_<status>` counter.
        tag_sets: Tag sets to include in a profile: any of `projects`, `categories` and `promoters`.
        login_providers: Providers in `tpps` that get an `is_oauth_<provider>` flag.
        drop_fields: Top-level fields to drop. Unknown names are ignored, and all other
            customer columns pass through.
        order_by: Sort columns that determine a customer's latest row, for tables without
            the unique export position `seq`.
        detail_order_column: The order details column that holds the order id.
        require_promoter: Include only orders with a known promoter in the status counters and
            payment total.
        promoter_name_lists: Use a promoter's `usernames` list, if present, instead of `username`.
        truncate_payments: Truncate each payment toward zero instead of summing exact amounts.
        skip_bad_payments: Skip unparseable payments instead of making the total null. They are
            still counted in `bad_payments`.
        keep_null_tags: Represent an order's unknown project or category as an empty tag.
        fail_on_orphans: Fail on orders that match no profile instead of only quarantining them.
    """

    payable_statuses: tuple[str, ...] = PAYABLE_STATUSES
    status_buckets: tuple[str, ...] = STATUS_BUCKETS
    tag_sets: tuple[str, ...] = ("projects", "categories", "promoters")
    login_providers: tuple[str, ...] = ("wechat", "qq")
    drop_fields: tuple[str, ...] = CONSUMED_FIELDS
    order_by: tuple[str, ...] = ()
    detail_order_column: str = "id"
    require_promoter: bool = True
    promoter_name_lists: bool = False
    truncate_payments: bool = True
    skip_bad_payments: bool = False
    keep_null_tags: bool = True
    fail_on_orphans: bool = False

    def tables(self) -> list[str]:
        """Return the shop tables required for a build with these settings."""
        required = {
            "shop_customers": True,
            "shop_orders": True,
            "order_details": "projects" in self.tag_sets
            or "categories" in self.tag_sets,
            "project_categories": "categories" in self.tag_sets,
            "categories": "categories" in self.tag_sets,
            "promoters": "promoters" in self.tag_sets or self.require_promoter,
        }
        return [table for table, is_required in required.items() if is_required]


DEFAULT_SETTINGS = ProfileSettings()
