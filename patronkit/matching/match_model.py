"""Match weights for probabilistic record linkage of customer profiles.

Implements the Fellegi-Sunter (1969) model. It is fitted on counts of agreement patterns, of which
there are at most a few thousand regardless of how many pairs Spark compares. The u probability
(agreement among non-matches) of an exact match is the value's frequency, expressed in bits; for the
other levels it is estimated from random pairs. The m probabilities (agreement among matches) are
learned from the candidates by expectation maximisation, so no labelled pairs are needed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column
from pyspark.sql.functions import col, least, lit, when

AGREEMENT_COLUMNS = (
    "name_agreement",
    "email_agreement",
    "phone_agreement",
    "purchase_agreement",
)
AGREEMENT_LEVELS = ("same", "similar", "different")
EM_ITERATIONS = 50

# A pair's agreement level for each field (None if either side is missing it), followed by
# the total rarity bits of its exactly matching values.
AgreementPattern = tuple[str | int | None, ...]


@dataclass(frozen=True)
class MatchModel:
    """Prior log odds that a random pair matches, plus a match weight per field and agreement level."""

    prior: float
    weights: Mapping[tuple[str, str], float]

    @classmethod
    def fit(
        cls,
        candidate_counts: Mapping[AgreementPattern, int],
        random_counts: Mapping[AgreementPattern, int],
        possible_pairs: int,
    ) -> MatchModel:
        """Fit the weights from pattern counts, treating non-candidate pairs as non-matches."""
        u_probs = _level_probabilities(random_counts) | {
            (field, "same"): 1.0 for field in AGREEMENT_COLUMNS
        }
        model = cls(-log(possible_pairs + 1) / 2, {})
        for _ in range(EM_ITERATIONS):
            expected_matches = {
                p: count * model.probability_of(p)
                for p, count in candidate_counts.items()
            }
            total_matches = sum(expected_matches.values())
            weights = {
                key: log(m_prob / u_probs[key])
                for key, m_prob in _level_probabilities(expected_matches).items()
            }
            model = cls(
                log((total_matches + 0.5) / (possible_pairs - total_matches + 0.5)),
                weights,
            )
        return model

    def log_odds(self) -> Column:
        """Return the match log odds computed from a row's `AGREEMENT_COLUMNS` and `rarity_bits`."""
        total_weight = sum(
            when(col(field) == level, weight).otherwise(0.0)
            for (field, level), weight in self.weights.items()
        )
        return self.prior + total_weight + log(2) * col("rarity_bits")

    def favours_conflict(self, field: str, rarity_bits: Column | None = None) -> Column:
        """Check whether a mismatch outscores a fuzzy match, or an exact match with `rarity_bits`."""
        min_agreement_weight = lit(self.weights[field, "similar"])
        if rarity_bits is not None:
            min_agreement_weight = least(
                min_agreement_weight, self.weights[field, "same"] + log(2) * rarity_bits
            )
        return min_agreement_weight < self.weights[field, "different"]

    def favours_unequal(self, field: str, rarity_bits: Column) -> Column:
        """Check whether a fuzzy match or a mismatch outscores an exact match with `rarity_bits`."""
        max_unequal_weight = max(
            self.weights[field, "similar"], self.weights[field, "different"]
        )
        return self.weights[field, "same"] + log(2) * rarity_bits < max_unequal_weight

    def probability_of(self, pattern: AgreementPattern) -> float:
        """Return the match probability of an agreement pattern."""
        *levels, rarity_bits = pattern
        total_weight = sum(
            self.weights.get(key, 0.0)
            for key in zip(AGREEMENT_COLUMNS, levels, strict=True)
        )
        return 1 / (1 + exp(-self.prior - total_weight - log(2) * rarity_bits))


def _smoothed_level_counts(pattern_counts: Mapping[AgreementPattern, float]) -> Counter:
    """Count pairs per field and level, adding a pseudocount of 0.5 to avoid zero probabilities."""
    level_counts = Counter(
        {
            (field, level): 0.5
            for field in AGREEMENT_COLUMNS
            for level in AGREEMENT_LEVELS
        }
    )
    for pattern, count in pattern_counts.items():
        level_counts.update(dict.fromkeys(zip(AGREEMENT_COLUMNS, pattern), count))
    return level_counts


def _level_probabilities(
    pattern_counts: Mapping[AgreementPattern, float],
) -> dict[tuple[str, str], float]:
    level_counts = _smoothed_level_counts(pattern_counts)
    return {
        (field, level): level_counts[field, level]
        / sum(level_counts[field, other] for other in AGREEMENT_LEVELS)
        for field in AGREEMENT_COLUMNS
        for level in AGREEMENT_LEVELS
    }
