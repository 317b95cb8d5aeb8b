"""Quality rules for documents and for the hosts that they come from, in built-in functions only.

A host on which most documents break a rule is not trusted with the rest either. Its failure rate is
first shrunk towards a beta prior that is fitted to all hosts, so a few bad pages do not condemn a
small host, while a large one is judged almost by its own record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    avg,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    transform,
    trim,
    var_pop,
    when,
)

from patronkit.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    doc_id,
    row_key,
    text_or_empty,
    drop_rejected_rows,
    extract_words,
)
from patronkit.llm.runtime import ensure_parallelism, materialize
from patronkit.operators.joins import skew_join

SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
REPEAT_WINDOW = 3
# The prior counts for at least and at most this many documents of a host.
PRIOR_STRENGTH_BOUNDS = (1.0, 1_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Limits for one document, and for the share of a host's documents that may break them."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_capital_share: float = 0.5
    max_duplicate_line_share: float = 0.5
    word_lengths: tuple[float, float] = (2.0, 20.0)
    max_host_failure_rate: float = 0.5


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, host: str = "source"
) -> DataFrame:
    """Each row's measures, the rules that it breaks, its host's record and the verdict `kept`.

    `base_failed` marks texts that are too short or mostly repeats, which null and empty ones are.
    A row is kept if it breaks no rule and its host is not rejected. A host is rejected if its
    shrunk failure rate is above both the limit and the mean of all hosts. Column `host` holds a
    name or a URL; rows in which it is null or empty belong to no host and are judged on their own.
    Repeated rows each count towards their host's rate.
    """
    return _compute_verdicts(docs, rules, host).drop(*ROW_KEY)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, host: str = "source"
) -> DataFrame:
    """The rows that `judge_quality` keeps, unchanged."""
    rejected = _compute_verdicts(docs, rules, host).where(~col("kept"))
    return drop_rejected_rows(docs, materialize(rejected.select(*ROW_KEY)), host)


def extract_domain(origin: Column) -> Column:
    """A name's or URL's host in lower case, without user, port and `www.`; null if it has none."""
    pattern = r"^(?:[^/?#]*://)?(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)"
    return nullif(
        regexp_extract(lower(trim(origin.cast("string"))), pattern, 1), lit("")
    )


def _compute_verdicts(docs: DataFrame, rules: QualityRules, host: str) -> DataFrame:
    texts = docs.select(
        *row_key(host),
        doc_id(),
        extract_domain(col(host)).alias("domain"),
        text_or_empty(),
    )
    judged = _with_failed_rules(
        materialize(_compute_text_metrics(ensure_parallelism(texts))), rules
    )
    hosts = materialize(
        judged.groupBy("domain").agg(
            F.count("*").alias("count"),
            count_if(col("failed_rules") != "").alias("failures"),
        )
    )
    named = hosts.dropna(subset="domain")
    mean, strength = _fit_prior(named)
    rate = (col("failures") + mean * strength) / (col("count") + strength)
    worse_than_usual = col("failures") / col("count") > mean + 1e-9
    host_verdicts = named.select(
        "domain",
        rate.alias("host_failure_rate"),
        ((rate > rules.max_host_failure_rate) & worse_than_usual).alias(
            "host_rejected"
        ),
    )
    return (
        skew_join(
            judged, host_verdicts, "domain", "left", spread_by=ROW_KEY, counts=hosts
        )
        .select(*judged.columns, "host_failure_rate", "host_rejected")
        .fillna({"host_rejected": False})
        .withColumn("kept", (col("failed_rules") == "") & ~col("host_rejected"))
    )


def _compute_text_metrics(texts: DataFrame) -> DataFrame:
    """Replace `text` by its measures, each taken within the row, so that no word is shuffled.

    Store the result before filtering it. A filter would be pushed through these projections, and
    the arrays would then be rebuilt for each of their own elements.
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    measures = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count("text", lit(UPPERCASE_PATTERN)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    return (
        texts.withColumns({"words": extract_words("text"), "lines": lines})
        .withColumn("windows", _sorted_windows(col("words")))
        .withColumns(
            {name: measure.cast("bigint") for name, measure in measures.items()}
        )
        .drop("text", "words", "lines", "windows")
    )


def _sorted_windows(words: Column) -> Column:
    """Each window's words and then its position, in fields named from '0' on."""
    count = greatest(size(words) - (REPEAT_WINDOW - 1), lit(0))
    shifted = [F.slice(words, shift + 1, count) for shift in range(REPEAT_WINDOW)]
    return sort_array(arrays_zip(*shifted, F.slice(sequence(lit(0), count), 1, count)))


def _count_repeated_words(windows: Column) -> Column:
    """How many words lie in a window that equals its neighbour in sorted order."""

    def place_if_repeat(window: Column, place: Column) -> Column:
        same = place > 0
        for field in map(str, reversed(range(REPEAT_WINDOW))):
            same &= window[field] == get(windows, place - 1)[field]
        return when(same, place).otherwise(0)

    def positions_of_both(place: Column) -> Column:
        starts = [get(windows, place - back)[str(REPEAT_WINDOW)] for back in (0, 1)]
        return array(
            *(start + shift for start in starts for shift in range(REPEAT_WINDOW))
        )

    repeats = array_remove(transform(windows, place_if_repeat), 0)
    return size(array_distinct(flatten(transform(repeats, positions_of_both))))


def _with_failed_rules(measured: DataFrame, rules: QualityRules) -> DataFrame:
    words, (shortest, longest) = col("n_words"), rules.word_lengths
    broken = {
        "few_words": words < rules.min_words,
        "repeats": 100 * col("n_repeat_words") > rules.max_repeat_percent * words,
        "symbols": col("n_symbols") > rules.max_symbols_per_word * words,
        "shouting": col("n_capitals") > rules.max_capital_share * col("word_chars"),
        "duplicate_lines": col("n_dup_lines")
        > rules.max_duplicate_line_share * col("n_lines"),
        "word_length": ~col("word_chars").between(shortest * words, longest * words),
    }
    base_failed = broken["few_words"] | broken["repeats"]
    names = concat_ws(",", *(when(rule, name) for name, rule in broken.items()))
    return measured.withColumns({"base_failed": base_failed, "failed_rules": names})


def _fit_prior(hosts: DataFrame) -> tuple[float, float]:
    """The mean and the strength (alpha + beta) of the prior, by the method of moments.

    Observed rates vary because hosts differ and because each is a finite sample. What is left of
    their variance after the sampling part gives the correlation within a host, 1 / (1 + strength).
    """
    rate = col("failures") / col("count")
    moments = hosts.agg(avg(rate), var_pop(rate), avg(1 / col("count"))).first()
    mean, variance, sampling = (moment or 0.0 for moment in moments)
    weakest, strongest = PRIOR_STRENGTH_BOUNDS
    between_hosts = variance - mean * (1 - mean) * sampling
    if between_hosts <= 1e-12:
        return mean, strongest
    strength = mean * (1 - mean) * (1 - sampling) / between_hosts - 1
    return mean, min(max(strength, weakest), strongest)
