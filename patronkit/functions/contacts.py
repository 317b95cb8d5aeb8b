"""Column expressions for names, email addresses and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lower, regexp_replace, trim, when

from patronkit.functions.values import ColumnOrName, as_column, null_if_empty


def full_name(
    first: ColumnOrName = "first_name", last: ColumnOrName = "last_name"
) -> Column:
    """Join the non-empty name parts with a space, without trimming; return '' if there are none."""
    return concat_ws(" ", null_if_empty(first), null_if_empty(last))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text for comparison; return null if the result is empty."""
    return null_if_empty(lower(trim(text)))


def normalize_email(email: ColumnOrName = "email") -> Column:
    """Normalize an email address for comparison; return null if it contains no '@'."""
    return when(as_column(email).contains("@"), normalize_text(email))


def normalize_phone(phone: ColumnOrName = "mobile") -> Column:
    """Strip non-digits from a phone number for comparison; return null if no digits remain."""
    return null_if_empty(regexp_replace(phone, "[^0-9]", ""))
