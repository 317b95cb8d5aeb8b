"""The delivery backlog, derived solely from outbox entries and receipts.

A key's latest entry is the one with the highest `entry_id`; arguments named `latest_entries` hold
only those. An entry is pending until there is a successful receipt for its key and payload hash.
Receipts are aggregated to one row per key and hash before being joined to entries, so neither a
frequently restaged key nor duplicate receipts can cause join skew or fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    isnotnull,
    max_by,
    monotonically_increasing_id,
    sha2,
    struct,
    when,
    xxhash64,
)

from patronkit.functions.json_values import to_lossless_json
from patronkit.functions.values import or_zero, utc_now
from patronkit.operators.combining import union_by_name
from patronkit.operators.joins import split_by_bloom_filter, anti_join_wide_rows
from patronkit.operators.ranking import first_per_key, latest_per_key
from patronkit.operators.sizing import fits_broadcast
from patronkit.storage.workspace import COMPACT_PARQUET_OPTIONS, materialize

ENTRY_COLUMNS = ("entry_id", "profile_key", "payload", "payload_hash", "staged_at")
PAYLOAD_KEY = ["profile_key", "payload_hash"]

_UNSENT_DEFAULTS = {
    "acknowledged": False,
    "tried": False,
    "sends": 0,
    "last_attempt": 0,
}


def serialize_profiles(profiles: DataFrame) -> DataFrame:
    """Serialize profiles to `profile_key`, a JSON `payload` with explicit nulls and its SHA-256."""
    payload = to_lossless_json(struct("*").dropFields("profile_key"))
    return profiles.select("profile_key", payload.alias("payload")).withColumn(
        "payload_hash", sha2("payload", 256)
    )


def generate_unique_id(existing: DataFrame | None, id_column: str) -> Column:
    """Generate unique ids above all those in `existing`. Allowing gaps avoids a shared counter."""
    new_id = monotonically_increasing_id() + 1
    if existing is None:
        return new_id
    return new_id + or_zero(existing.agg(F.max(id_column)).scalar())


def build_initial_entries(payloads: DataFrame) -> DataFrame:
    """Build the entries of a new outbox from `payloads`."""
    metadata = {
        "entry_id": generate_unique_id(None, "entry_id"),
        "staged_at": utc_now(),
    }
    return payloads.withColumns(metadata).select(*ENTRY_COLUMNS)


def build_changed_entries(entries: DataFrame, payloads: DataFrame) -> DataFrame:
    """Build entries for new or changed `payloads`. Unchanged payloads keep their existing entry."""
    candidates = get_latest_entries(
        split_by_bloom_filter(entries, payloads, "profile_key")[0]
    )
    new_hashes = payloads.select("profile_key", col("payload_hash").alias("new_hash"))
    same_hash = (col("payload_hash") == col("new_hash")).eqNullSafe(True)
    unchanged = materialize(
        candidates.join(new_hashes, "profile_key")
        .where(same_hash)
        .select("profile_key")
    )
    changed = anti_join_wide_rows(payloads, unchanged, "profile_key")
    metadata = {
        "entry_id": generate_unique_id(entries, "entry_id"),
        "staged_at": utc_now(),
    }
    return changed.withColumns(metadata).select(*ENTRY_COLUMNS)


def with_entry_key(entries: DataFrame) -> DataFrame:
    """Add `entry_key`, a join key that works even if `entry_id` is null or duplicated."""
    return entries.withColumn("entry_key", struct("entry_id", "profile_key"))


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each profile key."""
    return latest_per_key(entries, "profile_key", "entry_id")


def is_failure() -> Column:
    """Return whether a send was rejected or received no response."""
    return ~col("ok").eqNullSafe(True)


def summarize_receipts(receipts: DataFrame) -> DataFrame:
    """Aggregate receipts to one delivery status row per profile key and payload hash.

    `sends` is a distinct count, so selecting it costs a second shuffle of the receipts.
    """
    return receipts.groupBy(*PAYLOAD_KEY).agg(
        bool_or("ok").alias("acknowledged"),
        bool_or(isnotnull("receipt_id")).alias("tried"),
        count_distinct("receipt_id").alias("sends"),
        F.max("attempt").alias("last_attempt"),
        max_by("error", struct("sent_at", "receipt_id")).alias("last_error"),
    )


def get_entry_states(latest_entries: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add the `summarize_receipts` columns to the latest entries; only `last_error` may be null."""
    joined = latest_entries.join(summarize_receipts(receipts), PAYLOAD_KEY, "left")
    return joined.fillna(_UNSENT_DEFAULTS)


def get_pending_entries(latest_entries: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the unacknowledged rows of `get_entry_states`."""
    states = get_entry_states(latest_entries, receipts)
    return states.where(~col("acknowledged")).drop("acknowledged", "tried")


def get_out_of_sync_entries(entries: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the `get_entry_states` rows whose payload differs from the last one accepted.

    Payload hashes are compared as 64-bit digests. The payloads are then fetched in a single scan,
    and those without receipts are not shuffled.
    """
    digest = xxhash64("payload_hash")
    latest_entries = get_latest_entries(entries.withColumn("staged", digest))
    accepted = receipts.where("ok").withColumn("held", digest)
    last_accepted = latest_per_key(accepted, "profile_key", ["sent_at", "receipt_id"])
    joined = with_entry_key(latest_entries.join(last_accepted, "profile_key", "left"))
    out_of_sync_keys = materialize(
        joined.where(~equal_null("staged", "held")).select("entry_key")
    )
    candidates = materialize(
        split_by_bloom_filter(with_entry_key(entries), out_of_sync_keys, "entry_key")[
            0
        ],
        **COMPACT_PARQUET_OPTIONS,
    )
    false_positives = materialize(
        candidates.select("entry_key").join(out_of_sync_keys, "entry_key", "left_anti")
    )
    out_of_sync = anti_join_wide_rows(candidates, false_positives, "entry_key").drop(
        "entry_key"
    )
    candidate_receipts = materialize(
        split_by_bloom_filter(receipts, candidates, PAYLOAD_KEY)[0]
    )
    if fits_broadcast(candidate_receipts):
        return get_entry_states(out_of_sync, candidate_receipts)
    possibly_sent, unsent = split_by_bloom_filter(
        out_of_sync, candidate_receipts, PAYLOAD_KEY
    )
    return union_by_name(
        [get_entry_states(possibly_sent, candidate_receipts), unsent]
    ).fillna(_UNSENT_DEFAULTS)


def progress(latest_entries: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return one row with the counts of staged, delivered, failed and unsent entries."""
    is_delivered = col("acknowledged")
    is_attempted = col("tried")
    return get_entry_states(latest_entries, receipts).agg(
        count("*").alias("staged"),
        count_if(is_delivered).alias("delivered"),
        count_if(~is_delivered & is_attempted).alias("failed"),
        count_if(~is_attempted).alias("unsent"),
        (count_if(~is_delivered) == 0).alias("complete"),
    )


def count_orphan_receipts(entries: DataFrame, receipts: DataFrame) -> Column:
    """Return a scalar subquery that counts receipts for payloads that were never staged."""
    staged_keys = entries.select(*PAYLOAD_KEY).distinct()
    orphans = summarize_receipts(receipts).join(staged_keys, PAYLOAD_KEY, "left_anti")
    return orphans.agg(or_zero(F.sum("sends"))).scalar()


def compact_backlog(entries: DataFrame, receipts: DataFrame) -> dict[str, DataFrame]:
    """Keep only the latest entries and the one receipt that determines each entry's state.

    That is the first successful receipt or else the highest attempt, preserving the retry count.
    """
    latest_entries = get_latest_entries(entries)
    priority_order = [
        when(col("ok"), col("receipt_id")).asc_nulls_last(),
        desc("attempt"),
        desc("receipt_id"),
    ]
    deduplicated = first_per_key(receipts, PAYLOAD_KEY, priority_order)
    retained_receipts = deduplicated.join(
        latest_entries, PAYLOAD_KEY, "left_semi"
    ).select(*receipts.columns)
    return {"entries": latest_entries, "receipts": retained_receipts}
