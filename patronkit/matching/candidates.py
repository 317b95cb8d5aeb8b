"""Blocking and candidate pair generation for matching guests to accounts.

A guest and an account share a composite blocking key for every combination of attributes they have
in common: full name or name token, email, phone number and project. A guest is also keyed by emails
within two edits of its own and phone numbers within one typo. However many accounts share a name,
one that also has a similar phone number is therefore alone, or nearly, under the more specific key.

Missing fields score differently from conflicting ones, so the accounts in a block are grouped by
which fields they lack. Under the most specific key that an account shares with a guest, the other
accounts in its group can differ from it only by agreeing where it conflicts. The first n records of
each group therefore contain the guest's top n matches, provided no conflict outscores an agreement.
A very common full name can score below a shared token, so the first n records with a name other
than the guest's are also included.

When a conflict does outscore an agreement, the group is scanned further until n records without
such an agreement are found for the guest. No later account can outrank those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    array_union,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    isnull,
    length,
    lit,
    overlay,
    reverse,
    sequence,
    split,
    substr,
    transform,
    when,
    xxhash64,
)

from patronkit.functions.keys import is_account_key
from patronkit.matching.contacts import find_one_edit_pairs, find_pairs_within_two_edits
from patronkit.matching.match_model import AGREEMENT_COLUMNS
from patronkit.operators.combining import union_by_name
from patronkit.operators.joins import skew_join
from patronkit.operators.ranking import top_per_key
from patronkit.storage.workspace import materialize, materialize_with_cleanup

PAIR_COLUMNS = ["guest_key", "account_key"]

_GROUP_KEY = ["key", "gaps"]
# Bit flags for the attributes that two profiles can share.
NAME, EMAIL, PHONE, PURCHASE, WHOLE_NAME = (2**bit for bit in range(5))


def to_bitmask(*conditions: Column) -> Column:
    """Return a bitmask with a bit set for each true condition, starting at the `NAME` bit."""
    return sum(
        when(condition, 2**bit).otherwise(0) for bit, condition in enumerate(conditions)
    )


def build_blocking_keys(profiles: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return a row per profile and blocking `key`, with a bitmask of the key's fields in `holds`."""

    def build_contact_blocks() -> DataFrame:
        blocking_keys = materialize(_contact_blocking_keys(profiles))
        shared_keys = materialize(
            blocking_keys.groupBy("key")
            .agg(
                count("*").alias("count"), count_if(is_account_key()).alias("accounts")
            )
            .where(col("accounts").between(1, col("count") - 1))
        )
        blocking_keys = skew_join(
            blocking_keys,
            shared_keys,
            "key",
            spread_by="profile_key",
            counts=shared_keys,
        )
        return blocking_keys.join(
            _with_missing_field_mask(profiles, purchases).drop("email", "phone"),
            "profile_key",
        )

    blocking_keys = materialize_with_cleanup(
        profiles.sparkSession, build_contact_blocks
    )
    multi_account_keys = blocking_keys.where(col("accounts") > 1)
    by_project = skew_join(
        purchases, multi_account_keys, "profile_key", spread_by="project_id"
    )
    project_key_columns = {
        "key": xxhash64("key", "project_id"),
        "holds": col("holds") + PURCHASE,
    }
    return union_by_name([blocking_keys, by_project.withColumns(project_key_columns)])


def candidate_pairs(
    profiles: DataFrame,
    purchases: DataFrame,
    n: int,
    blocking_keys: DataFrame | None = None,
) -> DataFrame:
    """Return distinct guest-account pairs that share a name or have a similar email or phone.

    `profiles` has `name`, `email`, `phone` and their hash, `record`. Within each group, accounts
    are deduplicated by record, keeping the lowest account key. Pass `blocking_keys` to reuse the
    output of `build_blocking_keys`.
    """
    if blocking_keys is None:
        blocking_keys = build_blocking_keys(profiles, purchases)
    guests, accounts = split_guests_and_accounts(blocking_keys)
    min_account_key = F.min("account_key").alias("account_key")
    records = accounts.groupBy(*_GROUP_KEY, "name", "record").agg(min_account_key)
    # Cap each name at n of the first 2n records, leaving n for names other than the guest's.
    top_per_name = top_per_key(records, [*_GROUP_KEY, "name"], ["account_key"], n)
    top_accounts = top_per_key(top_per_name, _GROUP_KEY, ["account_key"], 2 * n)
    top_accounts = materialize(top_accounts.select("key", "account_key"))
    return (
        skew_join(guests, top_accounts, "key", spread_by="guest_key")
        .select(*PAIR_COLUMNS)
        .distinct()
    )


def generate_additional_comparisons(
    blocking_keys: DataFrame,
    unresolved: DataFrame,
    n: int,
    compare: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield batches of compared pairs for the `unresolved` guests.

    Together with the candidate pairs, the batches contain each of these guests' top n matches.
    `unresolved` has `guest_key` and `harmful`, a bitmask of the agreements that lower its score.
    `compare` adds the `AGREEMENT_COLUMNS` and the account's `record` to pairs. Each batch quadruples
    the scan depth in the incomplete groups, both per group and per record.
    """
    guests, accounts = split_guests_and_accounts(blocking_keys)
    harmful_mask = col("harmful")

    def filter_unresolved(df: DataFrame, resolved_mask_col: str) -> DataFrame:
        masked = df.withColumn(
            "harmful", harmful_mask.bitwiseAND(bitwise_not(resolved_mask_col))
        )
        return masked.where(harmful_mask % WHOLE_NAME > 0)

    guests = skew_join(guests, unresolved, "guest_key", spread_by="key")
    guests = materialize(
        filter_unresolved(guests, "holds").select("guest_key", "key", "harmful")
    )
    pending_keys = guests.select("key").distinct()
    accounts = skew_join(
        accounts, pending_keys, "key", "left_semi", spread_by="account_key"
    )
    accounts = materialize(accounts.select(*_GROUP_KEY, "record", "account_key"))
    groups = accounts.groupBy(*_GROUP_KEY).count().where(col("count") > 1).drop("count")
    pending = skew_join(guests, groups, "key", spread_by="guest_key")
    pending = materialize(filter_unresolved(pending, "gaps"))
    depth = 2
    while not pending.isEmpty():
        groups = pending.select(*_GROUP_KEY).distinct()
        members = skew_join(
            accounts, groups, _GROUP_KEY, "left_semi", spread_by="account_key"
        )
        top_accounts = materialize(_top_accounts_per_group(members, depth, n * depth))
        pairs = materialize(
            skew_join(pending, top_accounts, _GROUP_KEY, spread_by="guest_key")
        )
        comparisons = compare(materialize(pairs.select(*PAIR_COLUMNS).distinct()))
        yield comparisons
        pending = materialize(
            _find_incomplete_groups(pairs.join(comparisons, PAIR_COLUMNS), n)
        )
        depth = 4 * depth


def _top_accounts_per_group(
    accounts: DataFrame, per_record: int, per_group: int
) -> DataFrame:
    """Return each group's first accounts. `ends_record` and `ends_group` flag possible truncation."""
    top_per_record = top_per_key(
        accounts, [*_GROUP_KEY, "record"], ["account_key"], per_record
    )
    top_per_record = top_per_record.withColumn(
        "ends_record", col("place") == per_record
    )
    top_accounts = top_per_key(top_per_record, _GROUP_KEY, ["account_key"], per_group)
    return top_accounts.withColumn("ends_group", col("place") == per_group).drop(
        "place", "record"
    )


def _find_incomplete_groups(comparisons: DataFrame, n: int) -> DataFrame:
    """Return the guest-group pairs where an account not yet compared could rank in the top n."""
    agreements = [col(field) != "different" for field in AGREEMENT_COLUMNS]
    harmful_agreements = to_bitmask(
        *agreements, col(AGREEMENT_COLUMNS[0]) == "same"
    ).bitwiseAND(col("harmful"))
    guest_group_key = ["guest_key", *_GROUP_KEY, "harmful"]
    records = comparisons.groupBy(*guest_group_key, "record").agg(
        F.min(harmful_agreements).alias("harm"),
        F.max("ends_record").alias("ends_record"),
        F.max("ends_group").alias("ends_group"),
    )
    # Accounts with the same record differ only in their purchases.
    needs_more_accounts = F.max(col("ends_record") & (col("harm") == PURCHASE))
    needs_more_records = F.max("ends_group") & (count_if(col("harm") == 0) < n)
    group_status = records.groupBy(*guest_group_key).agg(
        (needs_more_accounts | needs_more_records).alias("open")
    )
    return group_status.where(col("open")).drop("open")


def split_guests_and_accounts(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into guests and accounts, renaming `profile_key` to `guest_key` or `account_key`."""
    return (
        df.where(~is_account_key()).withColumnRenamed("profile_key", "guest_key"),
        df.where(is_account_key()).withColumnRenamed("profile_key", "account_key"),
    )


def _with_missing_field_mask(profiles: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add `gaps`, a bitmask of which of name, email, phone and purchases are missing."""
    buyers = purchases.select("profile_key", lit(True).alias("has_bought")).distinct()
    fields = ("name", "email", "phone", "has_bought")
    missing_mask = to_bitmask(*map(isnull, fields))
    return profiles.join(buyers, "profile_key", "left").withColumn("gaps", missing_mask)


def _contact_blocking_keys(profiles: DataFrame) -> DataFrame:
    """Return each profile's blocking keys that include at least a full name, email or phone."""

    def explode_with_blank(values: Column) -> Column:
        return explode(array_union(array(lit("")), array_compact(values)))

    # The trailing space distinguishes a name token from a single-word full name.
    variants = {
        "name": transform(split("name", " "), lambda word: concat(word, lit(" ")))
    }
    expanded = profiles
    phones = profiles.select(col("phone").alias("value")).dropna().distinct()
    for field, similar in {
        "email": _find_similar_mailboxes(profiles),
        "phone": _generate_typo_variants(phones),
    }.items():
        typos = similar.toDF(field, f"near_{field}")
        expanded = skew_join(expanded, typos, field, "left", spread_by="profile_key")
        variants[field] = when(~is_account_key(), col(f"near_{field}"))
    for field, field_variants in variants.items():
        values = array_prepend(coalesce(field_variants, array()), col(field))
        expanded = expanded.withColumn(f"by_{field}", explode_with_blank(values))
    is_full_name = col("by_name") == col("name")
    is_selective = is_full_name | (concat("by_email", "by_phone") != "")
    field_mask = to_bitmask(
        *(col(f"by_{field}") != "" for field in variants), is_full_name
    )
    key = xxhash64("by_name", "by_email", "by_phone").alias("key")
    return expanded.where(is_selective).select(
        "profile_key", key, field_mask.alias("holds")
    )


def _find_similar_mailboxes(profiles: DataFrame) -> DataFrame:
    """For each guest email, collect the account emails at an edit distance of one or two."""
    emails_by_side = (
        side.select("email").dropna().distinct()
        for side in split_guests_and_accounts(profiles)
    )
    pairs = find_pairs_within_two_edits(*emails_by_side)
    return materialize(
        pairs.groupBy("value").agg(collect_list("other").alias("others"))
    )


def _generate_typo_variants(values: DataFrame) -> DataFrame:
    """For each of the distinct `values`, collect the others one edit or adjacent transposition away.

    The size of each list is bounded by the alphabet size and the string length.
    """
    values = materialize(values)
    edit_pairs = (
        find_one_edit_pairs(values, "value")
        .select("a.value", "b.value")
        .toDF("value", "other")
    )
    position = col("at")
    transposed = overlay("value", reverse(substr("value", position, lit(2))), position)
    transposed_pairs = (
        values.withColumn("at", explode(sequence(lit(1), length("value"))))
        .select("value", transposed.alias("other"))
        .where(col("value") < col("other"))
        .join(values.toDF("other"), "other", "left_semi")
    )
    symmetric_pairs = array(array("value", "other"), array("other", "value"))
    pairs = edit_pairs.unionByName(transposed_pairs).select(
        explode(symmetric_pairs).alias("pair")
    )
    value = col("pair")[0].alias("value")
    other = col("pair")[1]
    return materialize(pairs.groupBy(value).agg(collect_list(other).alias("others")))
