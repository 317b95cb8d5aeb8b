"""Tests for customer deduplication and record linkage."""

from __future__ import annotations

from itertools import combinations, product
from random import Random

import pytest

from patronkit.matching import jobs, linkage
from patronkit.matching.clusters import build_golden_records
from patronkit.matching.contacts import find_one_edit_pairs, find_pairs_within_two_edits
from patronkit.matching.linkage import merge_candidates
from patronkit.matching.match_model import (
    AGREEMENT_COLUMNS,
    AGREEMENT_LEVELS,
    MatchModel,
)
from tests.support import (
    bag,
    index_by_key,
    measured_writes,
    rows_shuffled,
    run_reference_sql,
)

# All names, addresses and phone numbers in this file are synthetic test data.
PROFILES_SCHEMA = "profile_key string, seq long, first_name string, last_name string, email string, mobile string"


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_pairs_match_brute_force(spark):
    texts = [
        "".join(letters)
        for size in range(5)
        for letters in product("aé🎭", repeat=size)
    ]
    texts += [
        "x" * 3000 + "ab",
        "x" * 3000 + "ac",
        "x" * 3000 + "ba",
        "x" * 2999 + "ab",
    ]
    actual = find_one_edit_pairs(
        spark.createDataFrame([(text,) for text in texts], ["text"]), "text"
    )
    expected = [
        pair for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)
    ]
    assert bag(actual.select("a.text", "b.text")) == bag(expected)


def test_two_edit_pairs_match_brute_force(spark):
    affixes = [
        "".join(letters)
        for size in range(5)
        for letters in product("aé🎭", repeat=size)
    ]
    texts = [(f"{'xyz' * repeats}{affix}",) for affix in affixes for repeats in (0, 21)]
    texts += [(f"{affix}{'xyz' * 30}",) for affix in affixes]
    values = spark.createDataFrame(texts, ["value"]).distinct()
    all_pairs = values.crossJoin(values.toDF("other"))
    expected = all_pairs.where("levenshtein(value, other) IN (1, 2)")
    assert bag(find_pairs_within_two_edits(values, values)) == bag(expected)


@pytest.mark.parametrize("lookalikes", [1, 10_000])
def test_two_edit_search_finds_edits_at_any_position(spark, monkeypatch, lookalikes):
    monkeypatch.setattr("patronkit.matching.contacts.MAX_LOOKALIKES", lookalikes)
    rng = Random(2)

    def apply_random_edit(text: str) -> str:
        pos = rng.randint(0, len(text))
        return text[:pos] + rng.choice(["", "é"]) + text[pos + rng.randrange(2) :]

    texts = ["".join(rng.choices("abcdefgh🎭", k=n % 30)) for n in range(900)]
    texts += [f"user{n}@x.example" for n in range(150)]
    edited_df = spark.createDataFrame(
        sorted({(apply_random_edit(apply_random_edit(text)),) for text in texts}),
        ["value"],
    )
    original_df = spark.createDataFrame(sorted({(text,) for text in texts}), ["other"])
    expected = edited_df.crossJoin(original_df).where(
        "levenshtein(value, other) IN (1, 2)"
    )
    assert bag(find_pairs_within_two_edits(edited_df, original_df)) == bag(expected)


def test_two_edit_search_limits_shuffled_rows_for_dissimilar_emails(spark):
    emails = spark.range(400).selectExpr(
        "concat(left(md5(string(id)), 20), '@x.example')"
    )
    with measured_writes(rows_shuffled) as shuffle_counts:
        shuffle_counts += rows_shuffled(find_pairs_within_two_edits(emails, emails))
    assert sum(shuffle_counts) < 150 * 400


def test_value_shared_by_more_than_ten_profiles_is_a_placeholder(spark):
    rows = [(f"gid{n}", n, None, None, "ten@x.example", None) for n in range(10)]
    rows += [
        (f"uid{n}", 100 + n, None, None, "eleven@x.example", None) for n in range(11)
    ]
    records = index_by_key(
        build_golden_records(spark.createDataFrame(rows, PROFILES_SCHEMA))
    )
    assert tuple(records["gid0"]) == ("gid0", "gid9", 10, "ten@x.example", None)
    assert tuple(records["uid0"]) == ("uid0", "uid0", 1, None, None)


def test_linkage_matches_fuzzy_duplicates_and_rejects_name_collisions(
    spark, as_on_large_tables
):
    rng = Random(7)

    def random_word() -> str:
        return "".join(rng.choices("abcdefghijklmnop", k=7))

    def random_phone() -> str:
        return f"0555{rng.randrange(10**9):09d}"

    rows, purchases, true_matches = [], [], set()
    for n in range(900):
        first = random_word()
        last = random_word()
        phone = random_phone()
        rows.append((f"uid{n}", n, first, last, f"{first}.{last}@x.example", phone))
        is_duplicate = n % 9 < 4
        purchases += [
            (f"uid{n}", n % 40),
            (f"gid{n}", n % 40 if is_duplicate else rng.randrange(40)),
        ]
        guest_fields = [
            (last.upper(), first, f"{first}{last}+shop@X.example", None),
            (first, None, f"{first[1:]}.{last}@x.example", f"+{phone[1:]}"),
            (first, last, f"{random_word()}@y.example", phone),
            (first, last, f" {first}.{last}@x.example ", phone),
            (
                (first, last, f"{random_word()}@y.example", random_phone())
                if n % 90 == 4
                else (None,) * 4
            ),
            (random_word(), random_word(), "none@x.example", "000"),
        ][min(n % 9, 5)]
        rows.append((f"gid{n}", 1000 + n, *guest_fields))
        if is_duplicate:
            true_matches.add((f"gid{n}", f"uid{n}"))

    result = merge_candidates(
        spark.createDataFrame(rows, PROFILES_SCHEMA),
        spark.createDataFrame(purchases, "profile_key string, project_id long"),
    ).collect()
    assert len(result) > len(true_matches)
    predicted = {
        (row.guest_key, row.account_key)
        for row in result
        if row.match_probability > 0.5
    }
    assert predicted == true_matches


def test_linkage_finds_best_account_per_guest_among_many_duplicates(spark):
    rows = [
        (f"uid{n}", n, "Ann", "Lee", "ann@x.example", "111") for n in range(100, 300)
    ]
    rows += [
        (f"gid{n}", n, "Ann", "Lee", "ann@x.example", "222") for n in range(300, 500)
    ]
    rows += [("uid999", 999, "Ann", "Lee", "ann@x.example", "222")]
    empty_purchases = spark.createDataFrame([], "profile_key string, project_id long")
    result = merge_candidates(
        spark.createDataFrame(rows, PROFILES_SCHEMA), empty_purchases
    )
    assert bag(result.where("place = 1").select("account_key")) == bag(
        [("uid999",)] * 200
    )
    assert result.count() <= 2 * 200


def test_fuzzy_duplicate_ranks_first_regardless_of_name_block_size(spark):
    rng, rows, purchases = Random(11), [], []
    for size in (10, 11, 10_000):
        name = ("Ann", f"Lee{size}")
        number = rng.randrange(10**8, 10**9)
        for n in range(size - 2):
            contacts = f"{rng.getrandbits(60):x}@x.example", str(rng.getrandbits(40))
            rows.append((f"uid{size}{n:05d}", n, *name, *contacts))
        rows.append(
            (f"uid999{size}", 0, *name, f"annlee{number}@x.example", f"{number}1")
        )
        rows.append((f"gid{size}", 0, *name, f"anlnee{number}@x.example", f"{number}2"))
        rows.append((f"gid{size}0000", 0, *name, None, None))
        purchases += [(row[0], size) for row in rows[-3:]]
    result = merge_candidates(
        spark.createDataFrame(rows, PROFILES_SCHEMA),
        spark.createDataFrame(purchases, "profile_key string, project_id long"),
    ).collect()
    assert len(result) == 6 * 5
    assert {row.guest_key: row.account_key for row in result if row.place == 1} == {
        f"gid{size}{suffix}": f"uid999{size}"
        for size in (10, 11, 10_000)
        for suffix in ("", "0000")
    }


def test_candidates_include_two_edit_emails_and_conflict_free_accounts_despite_shared_names(
    spark,
):
    rng, rows = Random(3), []
    for n, last in enumerate(["Lee", "Roe"] * 8):
        contacts = f"{rng.getrandbits(60):x}@x.example", str(rng.getrandbits(40))
        rows.append((f"uid{100 + n}", n, "Ann", last, *contacts))
    rows += [
        ("gid1", 0, "Ann", "Lee", "annlee1984@x.example", None),
        ("uid901", 0, "Ann", "Lee", "anmlee1934@x.example", None),
        ("gid2", 0, "Ann", "Roe", "roe@y.example", "5550100"),
        ("uid902", 0, "Ann", "Roe", None, None),
    ]
    empty_purchases = spark.createDataFrame([], "profile_key string, project_id long")
    profiles = linkage._normalize_match_fields(
        spark.createDataFrame(rows, PROFILES_SCHEMA)
    )
    pairs = set(linkage.candidate_pairs(profiles, empty_purchases, 5).collect())
    assert {("gid1", "uid901"), ("gid2", "uid902")} <= pairs
    assert len(pairs) == 2 * (5 + 1)


@pytest.mark.parametrize(
    "weights", [(-0.1, 4.0, -2.0), (-0.1, -1.0, 0.5), (-9.0, 4.0, -2.0)]
)
def test_linkage_matches_brute_force_scoring(spark, monkeypatch, weights):
    """The second and third weight sets score a disagreement higher than an agreement."""
    weight_by_level = dict(zip(AGREEMENT_LEVELS, weights))
    model = MatchModel(
        -9.0,
        {
            item: weight_by_level[item[1]]
            for item in product(AGREEMENT_COLUMNS, AGREEMENT_LEVELS)
        },
    )
    monkeypatch.setattr(MatchModel, "fit", lambda *_: model)
    rng, rows, purchase_rows = Random(5), [], []
    for key in [*(f"uid{n}" for n in range(600)), *(f"gid{n}" for n in range(80))]:
        names = [("Ann", "Lee"), ("Ann", "Roe"), ("Bo", "Fay"), (None, None)]
        local_part = "".join(rng.choices("abcdef", k=rng.randint(5, 7)))
        email = rng.choice([None, "none@x.example", *[f"{local_part}@x.example"] * 3])
        phone = rng.choice([None, "555", "556", *[str(rng.getrandbits(40))] * 3])
        rows.append((key, 0, *rng.choices(names, [20, 1, 1, 1])[0], email, phone))
        purchase_rows += [
            (key, project) for project in rng.sample(range(6), rng.randrange(3))
        ]
    profiles = spark.createDataFrame(rows, PROFILES_SCHEMA)
    purchases = spark.createDataFrame(
        purchase_rows, "profile_key string, project_id long"
    )

    def find_pairs_brute_force(df, *_):
        all_pairs = df.alias("g").crossJoin(df.alias("a"))
        return all_pairs.where(
            "g.profile_key LIKE 'gid%' AND a.profile_key LIKE 'uid%' AND (g.name = a.name"
            " OR levenshtein(g.email, a.email) <= 2 OR levenshtein(g.phone, a.phone) <= 1)"
        ).selectExpr("g.profile_key AS guest_key", "a.profile_key AS account_key")

    actual = bag(merge_candidates(profiles, purchases))
    monkeypatch.setattr(linkage, "candidate_pairs", find_pairs_brute_force)
    assert actual == bag(merge_candidates(profiles, purchases))


def test_negative_shared_project_weight_does_not_cross_join_name_block(
    spark, monkeypatch
):
    weights = dict.fromkeys(product(AGREEMENT_COLUMNS, AGREEMENT_LEVELS), 0.0) | {
        (AGREEMENT_COLUMNS[-1], "similar"): -1.0
    }
    monkeypatch.setattr(MatchModel, "fit", lambda *_: MatchModel(-9.0, weights))
    original_compare = linkage._compare
    pair_counts = []

    def spy_compare(pairs, *args):
        pair_counts.append(pairs.count())
        return original_compare(pairs, *args)

    monkeypatch.setattr(linkage, "_compare", spy_compare)
    # Even-numbered accounts are duplicates; odd-numbered accounts each have a unique phone number.
    rows = [
        (f"uid{n}", 0, "Ann", "Lee", None, str(n) * (n % 2)) for n in range(1000, 3000)
    ]
    rows += [(f"gid{n}", 0, "Ann", "Lee", None, None) for n in range(30)]
    purchase_rows = [(row[0], 1) for row in rows[:12] + rows[-30:]]
    result = merge_candidates(
        spark.createDataFrame(rows, PROFILES_SCHEMA),
        spark.createDataFrame(purchase_rows, "profile_key string, project_id long"),
    )
    expected = [
        (rank, f"uid{n}") for rank, n in enumerate([1012, 1013, 1015, 1017, 1019], 1)
    ]
    assert bag(result.select("place", "account_key")) == bag(expected * 30)
    assert sum(pair_counts) < 30 * 100


def test_project_overlap_uses_full_purchase_history_of_any_size(
    spark, as_on_large_tables
):
    rng = Random(9)
    projects_by_key = {
        f"{prefix}{n}": set(rng.sample(range(6_000), size))
        for prefix in ("gid", "uid")
        for n, size in enumerate([0, 1, 30, 64, 65, 66, 90, 900])
    }
    purchases = spark.createDataFrame(
        [(key, project) for key in projects_by_key for project in projects_by_key[key]],
        "profile_key string, project_id long",
    )
    profiles = spark.createDataFrame(
        [(key, 0, *[None] * 4) for key in projects_by_key], PROFILES_SCHEMA
    )
    features = linkage._build_profile_features(
        linkage._normalize_match_fields(profiles), purchases, len(projects_by_key)
    )
    pairs = [(f"gid{g}", f"uid{a}", False) for g, a in product(range(8), repeat=2)]
    pairs_df = spark.createDataFrame(pairs, [*linkage.PAIR_COLUMNS, "by_chance"])
    actual = linkage._compare(pairs_df, features, purchases).select(
        *linkage.PAIR_COLUMNS, AGREEMENT_COLUMNS[-1]
    )

    def get_agreement_level(left: set, right: set) -> str | None:
        return ("similar" if left & right else "different") if left and right else None

    assert bag(actual) == bag(
        (g, a, get_agreement_level(projects_by_key[g], projects_by_key[a]))
        for g, a, _ in pairs
    )


@pytest.mark.parametrize("shop", ["medium_dir", "large_dir"])
def test_linkage_recall_on_known_registered_guests(spark, request, shop):
    """The model never sees the known guest-to-account links, so they serve as held-out labels."""
    data_dir = request.getfixturevalue(shop)
    true_matches = set(run_reference_sql(data_dir, "matching", "registered_guests"))
    top_candidates = (
        jobs.probabilistic_customer_matching(spark, data_dir)
        .where("place = 1")
        .collect()
    )
    predicted = {
        (row.guest_key, row.account_key)
        for row in top_candidates
        if row.match_probability > 0.5
    }
    assert len(true_matches) > 50 and len(true_matches & predicted) >= 0.85 * len(
        true_matches
    )


def test_linkage_ranks_candidates_per_guest_by_match_probability(spark, awkward_dir):
    rows = sorted(jobs.probabilistic_customer_matching(spark, awkward_dir).collect())
    assert rows and all(0 <= row.match_probability <= 1 for row in rows)
    for previous, current in zip(rows, rows[1:]):
        if previous.guest_key == current.guest_key:
            assert current.place == previous.place + 1
            assert current.match_probability <= previous.match_probability
