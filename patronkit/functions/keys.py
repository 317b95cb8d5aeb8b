"""Profile keys: 'uid<id>' for a registered account and 'gid<guest id>' for a guest.

Account ids and guest ids come from separate, overlapping ranges, so the prefixes prevent
collisions. Null and zero ids are treated as missing; negative ids are valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, substr, when

from patronkit.functions.values import ColumnOrName, as_column, is_present

ACCOUNT_PREFIX = "uid"
GUEST_PREFIX = "gid"


def _add_prefix(prefix: str, value: ColumnOrName) -> Column:
    return when(is_present(value), concat(lit(prefix), as_column(value).cast("string")))


def account_key(account_id: ColumnOrName) -> Column:
    """Return the profile key for an account, or null if the id is missing."""
    return _add_prefix(ACCOUNT_PREFIX, account_id)


def guest_key(guest_id: ColumnOrName) -> Column:
    """Return the profile key for a guest, or null if the id is missing."""
    return _add_prefix(GUEST_PREFIX, guest_id)


def profile_key(account_id: ColumnOrName, guest_id: ColumnOrName) -> Column:
    """Return the account key, falling back to the guest key; null if both ids are missing."""
    return coalesce(account_key(account_id), guest_key(guest_id))


def is_account_key(key: ColumnOrName = "profile_key") -> Column:
    """Return whether a key belongs to a registered account."""
    return as_column(key).startswith(ACCOUNT_PREFIX)


def extract_account_id(key: ColumnOrName = "profile_key") -> Column:
    """Extract the account id from a key as a string; null for a guest key."""
    return when(
        is_account_key(key), substr(as_column(key), lit(len(ACCOUNT_PREFIX) + 1))
    )


def key_kind(key: ColumnOrName = "profile_key") -> Column:
    """Classify a key as 'registered' or 'guest'."""
    return when(is_account_key(key), "registered").otherwise("guest")


def is_from_guest(guest_id: ColumnOrName = "guest_id") -> Column:
    """Return true for a positive guest id; false for null, zero, negative or non-numeric ids."""
    return coalesce(as_column(guest_id).try_cast("double") > 0, lit(False))
