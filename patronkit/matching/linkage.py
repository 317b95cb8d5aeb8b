"""Probabilistic matching of guest profiles to accounts: comparing and ranking candidate pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    log,
    log2,
    md5,
    pmod,
    regexp_replace,
    sort_array,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from patronkit.functions.contacts import (
    normalize_email,
    normalize_text,
    full_name,
    normalize_phone,
)
from patronkit.functions.keys import is_account_key
from patronkit.functions.values import alias_columns, null_if_empty, or_zero
from patronkit.matching.candidates import (
    PAIR_COLUMNS,
    WHOLE_NAME,
    to_bitmask,
    candidate_pairs,
    generate_additional_comparisons,
    split_guests_and_accounts,
    build_blocking_keys,
)
from patronkit.matching.contacts import CONTACT_KEY_COLUMNS, explode_contacts
from patronkit.matching.match_model import AGREEMENT_COLUMNS, MatchModel
from patronkit.operators.combining import union_by_name
from patronkit.operators.joins import grid_join, skew_join
from patronkit.operators.ranking import first_per_key, top_per_key
from patronkit.storage.workspace import materialize, materialize_with_cleanup

MATCH_FIELDS = ("name", "email", "phone")

# Pseudocount for a value that appears in no profile outside the compared pair.
UNSEEN_VALUE_PSEUDOCOUNT = 0.02
# Maximum number of projects stored inline per profile. Buyers with more are resolved with a join.
MAX_LISTED_PROJECTS = 64


def merge_candidates(
    profiles: DataFrame,
    purchases: DataFrame,
    top_n: int = 5,
    random_pairs_per_guest: int = 4,
) -> DataFrame:
    """Return each guest's `top_n` accounts by `match_probability`, with the supporting evidence.

    `profiles` holds the current customer rows and `purchases` the distinct buyer-project pairs.
    Accounts with the same name, email and phone are deduplicated and counted in `identical_accounts`.
    Non-match agreement rates are estimated from about `random_pairs_per_guest` random pairs per guest.
    """
    normalized = materialize(_normalize_match_fields(profiles))
    num_accounts, num_profiles = normalized.agg(
        count_if(is_account_key()), F.count("*")
    ).first()
    num_buckets = max(num_accounts // random_pairs_per_guest, 1)
    blocking_keys = build_blocking_keys(normalized, purchases)
    candidates = candidate_pairs(normalized, purchases, top_n, blocking_keys)
    all_pairs = union_by_name(
        [
            candidates.withColumn("by_chance", lit(False)),
            _sample_random_pairs(normalized, num_buckets).withColumn(
                "by_chance", lit(True)
            ),
        ]
    )
    features = materialize(_build_profile_features(normalized, purchases, num_profiles))
    comparisons = _compare(materialize(all_pairs), features, purchases)

    pattern_counts = {False: {}, True: {}}
    patterns = comparisons.groupBy(
        "by_chance", *AGREEMENT_COLUMNS, "rarity_bits"
    ).count()
    for is_random, *pattern, num_pairs in patterns.collect():
        pattern_counts[is_random][tuple(pattern)] = num_pairs
    model = MatchModel.fit(
        pattern_counts[False],
        pattern_counts[True],
        num_accounts * (num_profiles - num_accounts),
    )

    def compare_candidates(pairs: DataFrame) -> DataFrame:
        return _compare(pairs.withColumn("by_chance", lit(False)), features, purchases)

    non_monotonic_guests = _find_non_monotonic_guests(features, model)
    if not non_monotonic_guests.isEmpty():
        additional = generate_additional_comparisons(
            blocking_keys, non_monotonic_guests, top_n, compare_candidates
        )
        comparisons = union_by_name([comparisons, *additional])

    scored = comparisons.where(~col("by_chance")).withColumn(
        "log_odds", model.log_odds()
    )
    rank_order = [desc("log_odds"), "account_key"]
    deduplicated = first_per_key(scored, ["guest_key", "record"], rank_order)
    return top_per_key(deduplicated, "guest_key", rank_order, top_n).select(
        "guest_key",
        "place",
        "account_key",
        (1 / (1 + exp(-col("log_odds")))).alias("match_probability"),
        *AGREEMENT_COLUMNS,
        "rarity_bits",
        "identical_accounts",
    )


def _normalize_match_fields(profiles: DataFrame) -> DataFrame:
    """Normalize match fields to ignore name order, email separators, '+' tags and trunk zeros."""
    return profiles.select(
        "profile_key",
        array_join(sort_array(split(normalize_text(full_name()), r"\s+")), " ").alias(
            "name"
        ),
        regexp_replace(normalize_email(), r"\+[^@]*|[._](?=.*@)", "").alias("email"),
        null_if_empty(regexp_replace(normalize_phone(), "^0+", "")).alias("phone"),
    ).withColumn("record", md5(to_json(struct(*MATCH_FIELDS))))


def _build_profile_features(
    normalized: DataFrame, purchases: DataFrame, num_profiles: int
) -> DataFrame:
    """Build one struct per profile with its match fields, their rarity in `bits` and its purchases.

    Rarity is based on a value's frequency outside the compared pair. A name made of common tokens
    is treated as common even if no other profile has that exact name.
    """
    name_tokens = normalized.select(
        "profile_key", lit("word"), explode(split("name", " "))
    )
    values = explode_contacts(
        normalized, **{field: col(field) for field in MATCH_FIELDS}
    ).union(name_tokens)
    counts = materialize(values.groupBy(*CONTACT_KEY_COLUMNS).count())
    values_with_counts = skew_join(
        values, counts, CONTACT_KEY_COLUMNS, spread_by="profile_key", counts=counts
    )

    def get_frequency(kind: str) -> Column:
        return when(col("contact_kind") == kind, col("count"))

    expected_name_count = num_profiles * exp(
        F.sum(log(get_frequency("word") / num_profiles))
    )
    other_counts = {field: F.max(get_frequency(field)) - 2 for field in MATCH_FIELDS}
    other_counts["name"] = greatest(other_counts["name"], expected_name_count)
    rarity_bits = {
        field: F.round(
            log2(num_profiles / greatest(count, lit(UNSEEN_VALUE_PSEUDOCOUNT)))
        ).cast("int")
        for field, count in other_counts.items()
    }
    rarities = values_with_counts.groupBy("profile_key").agg(
        struct(*alias_columns(rarity_bits)).alias("bits")
    )
    duplicate_counts = normalized.where(is_account_key()).groupBy("record").count()
    feature_struct = struct(
        *MATCH_FIELDS, "record", "count", "bits", "bought", "projects"
    )
    return (
        skew_join(
            normalized, duplicate_counts, "record", "left", spread_by="profile_key"
        )
        .join(rarities, "profile_key", "left")
        .join(_aggregate_buyer_projects(purchases), "profile_key", "left")
        .select("profile_key", feature_struct.alias("person"))
    )


def _aggregate_buyer_projects(purchases: DataFrame) -> DataFrame:
    """Return each buyer's project count (`bought`) and `projects` (null above `MAX_LISTED_PROJECTS`)."""
    project_counts = materialize(purchases.groupBy("profile_key").count())
    hot_buyers = materialize(project_counts.where(col("count") > MAX_LISTED_PROJECTS))
    filtered = skew_join(
        purchases,
        hot_buyers,
        "profile_key",
        "left_anti",
        spread_by="project_id",
        counts=hot_buyers,
    )
    project_lists = filtered.groupBy("profile_key").agg(
        collect_list("project_id").alias("projects")
    )
    return project_counts.withColumnRenamed("count", "bought").join(
        project_lists, "profile_key", "left"
    )


def _find_non_monotonic_guests(described: DataFrame, model: MatchModel) -> DataFrame:
    """Return guests for whom a mismatch outscores an agreement, with those fields as bitmask `harmful`."""
    person = col("person")
    rarity_bits = col("person.bits")
    name, email, phone, purchase = AGREEMENT_COLUMNS
    non_monotonic_mask = to_bitmask(
        person["name"].isNotNull() & model.favours_conflict(name),
        person["email"].isNotNull()
        & model.favours_conflict(email, rarity_bits["email"]),
        person["phone"].isNotNull()
        & model.favours_conflict(phone, rarity_bits["phone"]),
        person["bought"].isNotNull() & model.favours_conflict(purchase),
        model.favours_unequal(name, rarity_bits["name"]),
    )
    guests, _ = split_guests_and_accounts(
        described.select("profile_key", non_monotonic_mask.alias("harmful"))
    )
    # Candidate generation already handles low-scoring exact name matches.
    return guests.where(col("harmful") % WHOLE_NAME > 0)


def _sample_random_pairs(normalized: DataFrame, num_buckets: int) -> DataFrame:
    """Sample pairs by joining each guest to the accounts in the same hash bucket."""
    bucketed = normalized.select(
        "profile_key", pmod(xxhash64("profile_key"), num_buckets).alias("lot")
    )
    guests, accounts = split_guests_and_accounts(bucketed)
    return guests.join(accounts, "lot").select(*PAIR_COLUMNS)


def _filter_pairs_with_shared_project(
    pairs: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return the pairs that share a project. The `asker` column names each pair's probe side."""
    purchases_by_side = dict(zip(PAIR_COLUMNS, split_guests_and_accounts(purchases)))

    def find_shared_projects(probe_key: str, lookup_key: str) -> DataFrame:
        side_pairs = pairs.where(col("asker") == probe_key).select(*PAIR_COLUMNS)
        probes = grid_join(
            purchases_by_side[probe_key],
            side_pairs,
            probe_key,
            spread_left="project_id",
            spread_right=lookup_key,
        )
        probes = materialize(probes)
        return skew_join(
            probes,
            purchases_by_side[lookup_key],
            [lookup_key, "project_id"],
            "left_semi",
            spread_by=probe_key,
        )

    matches = union_by_name(
        [
            find_shared_projects(*PAIR_COLUMNS),
            find_shared_projects(*reversed(PAIR_COLUMNS)),
        ]
    )
    return matches.select(*PAIR_COLUMNS, lit(True).alias("bought_alike")).distinct()


def _compare(pairs: DataFrame, described: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute each pair's `AGREEMENT_COLUMNS` using the profile features in `described`."""
    with_guest = pairs.join(described.toDF("guest_key", "guest"), "guest_key")
    pair_features = skew_join(
        with_guest,
        described.toDF("account_key", "account"),
        "account_key",
        spread_by="guest_key",
    )
    guest, account = col("guest"), col("account")

    def classify_agreement(field: str, is_similar: Column) -> Column:
        is_equal = guest[field] == account[field]
        return (
            when(is_equal, "same")
            .when(is_similar, "similar")
            .when(~is_equal, "different")
        )

    def is_within_edit_distance(field: str, max_distance: int) -> Column:
        return levenshtein(guest[field], account[field], max_distance) >= 0

    shares_name_token = arrays_overlap(
        split(guest["name"], " "), split(account["name"], " ")
    )
    levels = (
        classify_agreement("name", shares_name_token),
        classify_agreement("email", is_within_edit_distance("email", 2)),
        classify_agreement("phone", is_within_edit_distance("phone", 1)),
    )
    rarity_bits = [
        when(guest[field] == account[field], guest["bits"][field])
        for field in MATCH_FIELDS
    ]
    guest_has_fewer = guest["bought"] <= account["bought"]
    comparisons = materialize(
        pair_features.select(
            *PAIR_COLUMNS,
            "by_chance",
            *alias_columns(dict(zip(AGREEMENT_COLUMNS, levels))),
            sum(map(or_zero, rarity_bits)).alias("rarity_bits"),
            "account.record",
            account["count"].alias("identical_accounts"),
            arrays_overlap(guest["projects"], account["projects"]).alias(
                "bought_alike"
            ),
            when(guest_has_fewer, PAIR_COLUMNS[0])
            .when(~guest_has_fewer, PAIR_COLUMNS[1])
            .alias("asker"),
        )
    )
    both_have_purchases = isnotnull("asker")
    needs_lookup = both_have_purchases & isnull("bought_alike")
    unresolved = comparisons.where(needs_lookup).drop("bought_alike")
    if not unresolved.isEmpty():
        overlaps = materialize_with_cleanup(
            unresolved.sparkSession,
            lambda: _filter_pairs_with_shared_project(unresolved, purchases),
        )
        comparisons = union_by_name(
            [
                comparisons.where(~needs_lookup),
                unresolved.join(overlaps, PAIR_COLUMNS, "left"),
            ]
        )
    purchase_level = when(col("bought_alike"), "similar").when(
        both_have_purchases, "different"
    )
    return comparisons.withColumn(AGREEMENT_COLUMNS[-1], purchase_level).drop(
        "bought_alike", "asker"
    )
