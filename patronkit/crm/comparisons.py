"""Match profiles to CRM records and report their differences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, struct, when

from patronkit.crm.merges import CONTACT_FIELDS
from patronkit.functions.contacts import normalize_text
from patronkit.functions.values import or_zero
from patronkit.operators.joins import skew_join


def match_by_email(lines: DataFrame, crm_records: DataFrame) -> DataFrame:
    """Match (`line_id`, `email`) rows to CRM records, ignoring case and surrounding whitespace.

    Records are pre-aggregated by address, so a widely shared placeholder does not fan out the join.
    """
    address_counts = (
        crm_records.groupBy(normalize_text("email").alias("address"))
        .agg(count("*").alias("candidates"), F.min("profile_key").alias("holder"))
        .where(col("address").isNotNull())
    )
    normalized_lines = lines.select("line_id", normalize_text("email").alias("address"))
    num_candidates = or_zero("candidates")
    outcome = (
        when(col("address").isNull(), "no_email")
        .when(num_candidates == 0, "unknown")
        .when(num_candidates == 1, "matched")
        .otherwise("ambiguous")
    )
    return skew_join(
        normalized_lines, address_counts, "address", "left", spread_by="line_id"
    ).select(
        "line_id",
        outcome.alias("outcome"),
        num_candidates.alias("candidates"),
        when(num_candidates == 1, col("holder")).alias("profile_key"),
    )


def reconcile(profiles: DataFrame, crm_records: DataFrame) -> DataFrame:
    """Return each key's `state` (missing, extra, changed or same) and its `changed_fields`."""
    contact = struct("profile_key", *CONTACT_FIELDS)
    source, target = col("ours"), col("theirs")
    changed_fields = concat_ws(
        ",",
        *(
            when(~source[field].eqNullSafe(target[field]), field)
            for field in CONTACT_FIELDS
        ),
    )
    state = (
        when(target.isNull(), "missing")
        .when(source.isNull(), "extra")
        .when(changed_fields != "", "changed")
        .otherwise("same")
    )
    return (
        profiles.select("profile_key", contact.alias("ours"))
        .join(
            crm_records.select("profile_key", contact.alias("theirs")),
            "profile_key",
            "full",
        )
        .select(
            "profile_key",
            state.alias("state"),
            when(source.isNotNull() & target.isNotNull(), changed_fields).alias(
                "changed_fields"
            ),
        )
    )
