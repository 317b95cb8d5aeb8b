"""Tag sets and the comma-wrapped strings in which the CRM stores them.

The CRM can only filter on "contains", so a set is written as ',a,b,' and searched for ',a,'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    bool_or,
    coalesce,
    collect_set,
    concat,
    lit,
    sort_array,
    when,
)

from patronkit.functions.values import ColumnOrName, as_column, null_if_empty


def collect_sorted_tags(tag: ColumnOrName, keep_null: bool = True) -> Column:
    """Aggregate distinct tags in byte order; with `keep_null`, append a null if any was null."""
    non_null_tags = sort_array(collect_set(tag))
    if not keep_null:
        return non_null_tags
    with_null = concat(non_null_tags, array(lit(None).cast("string")))
    return when(bool_or(as_column(tag).isNull()), with_null).otherwise(non_null_tags)


def merge_tags(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Merge and deduplicate two tag arrays, preserving order. A null array is treated as empty."""
    empty_array = array().cast("array<string>")
    return array_union(coalesce(first, empty_array), coalesce(second, empty_array))


def format_tags(tags: ColumnOrName) -> Column:
    """Format [a, b] as ',a,b,' and [a, null] as ',a,,'; return '' for null, [] and [null]."""
    joined = null_if_empty(array_join(tags, ",", ""))
    return coalesce(concat(lit(","), joined, lit(",")), lit(""))
