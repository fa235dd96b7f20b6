"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Two base rules are fixed. Every other rule has a grid of cutoffs from lenient to strict. A *sweep*
(the ``ladder`` column) tightens its rules together, level by level. One sweep uses all rules and
the others each exclude one, in case that rule does not suit a stratum. Per stratum, labelled
documents give an exact binomial upper bound on each level's false rejection rate. Rejections are
monotonic along a sweep, so its levels form a fixed-sequence test that needs no correction; a
Bonferroni correction applies across sweeps and strata. Among the levels whose bound is within the
limit, the one that best separates bad from good documents is selected (Angelopoulos et al.,
"Learn then Test", 2021).
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.frames import (
    batch_udf,
    broadcast_if_small,
    expand_struct,
    prefilter_by_ids,
    select_texts,
)
from shelfmart.llm.text_signals import SIGNALS, measure_texts
from shelfmart.sources.scratch import materialize


class Rule(NamedTuple):
    """Rejects a document if ``count / per`` exceeds the cutoff."""

    count: str
    per: str
    lenient: float
    strict: float


RULES = {
    "symbols": Rule("n_symbols", "n_words", 1.0, 0.05),
    "duplicate_lines": Rule("n_dup_lines", "n_lines", 0.95, 0.3),
    "shouting": Rule("n_shouted_words", "n_words", 0.95, 0.2),
    "letterless_words": Rule("n_letterless_words", "n_words", 0.95, 0.2),
    "stutter": Rule("n_stuttered_words", "n_words", 0.9, 0.1),
    "long_words": Rule("word_chars", "n_words", 30.0, 10.0),
    "short_words": Rule("n_words", "word_chars", 0.9, 1 / 3),
}
LEVELS = 20
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30

# Each sweep is identified by the rule it excludes; None means all rules apply.
_RULE_SWEEPS = (None, *RULES)
_CALIBRATION_SCHEMA = (
    "stratum string, cutoffs array<double>, n_good long, good_rejected long, n_bad long, "
    "bad_rejected long, false_rejection_bound double"
)


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str | None = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate ``cutoffs`` per ``stratum``, in ``RULES`` order, on all labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). If the labels are a random
    sample, then with the given confidence every stratum's cutoffs reject at most
    ``max_false_rejection`` of the good documents that pass the base rules. Each output row also
    includes the supporting counts and ``false_rejection_bound``.

    A stratum with too few good labels gets no row, so only the base rules apply to it. Null is a
    valid stratum, and holds all documents when ``stratum`` is None. A null cutoff disables its
    rule; if no level qualifies, all cutoffs are null. Null ids and labels are dropped, and
    duplicate texts count once. Only counts are shuffled, never texts.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(quality) > 0 AS good"
    ).dropna()
    valid_labels = materialize(valid_labels.distinct())
    texts = prefilter_by_ids(
        _select_texts_with_stratum(docs, stratum), valid_labels.select("doc_id")
    )
    counts = materialize(
        _compute_signals(texts, "doc_id", "stratum", F.xxhash64("text"))
        .where("NOT base_failed")
        .join(valid_labels, "doc_id")
        .drop("doc_id")
        .distinct()
        .select(
            "stratum",
            "good",
            F.posexplode(_first_rejecting_levels()).alias("ladder", "level"),
        )
        .groupBy("stratum", "ladder", "level")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )

    def bonferroni_alpha(n_strata: int) -> float:
        return (1 - confidence) / (max(n_strata, 1) * len(_RULE_SWEEPS))

    good_counts = counts.where("ladder = 0").groupBy("stratum").sum("good")
    min_good = math.log(bonferroni_alpha(good_counts.count())) / math.log1p(
        -max_false_rejection
    )
    eligible_strata = good_counts.where(F.col("sum(good)") >= min_good).selectExpr(
        "stratum AS own"
    )
    alpha = bonferroni_alpha(eligible_strata.count())

    def calibrate_stratum(stratum_counts: pd.DataFrame) -> pd.DataFrame:
        return _choose_level(stratum_counts, max_false_rejection, alpha)

    return materialize(
        counts.join(eligible_strata, F.expr("stratum <=> own"), "left_semi")
        .groupBy("stratum")
        .applyInPandas(calibrate_stratum, _CALIBRATION_SCHEMA)
    )


def apply_rules(
    docs: DataFrame, calibration: DataFrame, stratum: str | None = "lang"
) -> DataFrame:
    """Return ``doc_id``, the ``SIGNALS``, ``base_failed``, ``failed_rules`` and ``kept`` per row.

    The base rules reject texts with fewer than 20 words (including null and empty texts) or with
    over 30% of their words in repeated windows. A value equal to its cutoff passes. Strata without
    calibrated cutoffs use only the base rules. Null and duplicate ids are passed through, and empty
    input gives an empty result. Each task must hold the words of its longest text in memory.
    """
    return _evaluate_rules(
        _select_texts_with_stratum(docs, stratum), calibration, "doc_id"
    )


def drop_low_quality(
    docs: DataFrame, calibration: DataFrame, stratum: str | None = "lang"
) -> DataFrame:
    """Filter ``docs`` to the rows that pass ``apply_rules``, preserving all columns."""
    texts = _select_texts_with_stratum(docs, stratum, F.struct("*").alias("row"))
    return _evaluate_rules(texts, calibration, "row").where("kept").select("row.*")


def binomial_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound at significance level ``alpha``."""
    if events >= trials:
        return 1.0
    k = np.arange(events + 1)
    log_binom = np.append(0.0, np.cumsum(np.log((trials - k[:-1]) / k[1:])))
    low, high = 0.0, 1.0
    for _ in range(40):
        rate = (low + high) / 2
        cdf = np.exp(
            log_binom + k * math.log(rate) + (trials - k) * math.log1p(-rate)
        ).sum()
        low, high = (rate, high) if cdf > alpha else (low, rate)
    return high


def _select_texts_with_stratum(
    docs: DataFrame, stratum: str | None, *extra_columns: Column
) -> DataFrame:
    stratum_col = F.col(stratum) if stratum else F.lit(None)
    return select_texts(
        docs, stratum_col.cast("string").alias("stratum"), *extra_columns
    )


def _compute_signals(texts: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    signals_udf = batch_udf(
        measure_texts, ", ".join(f"{name} long" for name in SIGNALS)
    )
    failure_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return texts.select(
        *passthrough_cols, expand_struct(signals_udf("text"))
    ).withColumn("base_failed", F.expr(failure_sql))


def _evaluate_rules(
    texts: DataFrame, calibration: DataFrame, passthrough_col: str
) -> DataFrame:
    cutoffs = F.col("cutoffs")
    stratum_cutoffs = broadcast_if_small(
        calibration.selectExpr("stratum AS own", "cutoffs"), F.size(cutoffs)
    )
    failed_rules = (
        F.when(F.try_divide(rule.count, rule.per) > cutoffs[index], name)
        for index, (name, rule) in enumerate(RULES.items())
    )
    return (
        _compute_signals(texts, passthrough_col, "stratum")
        .join(stratum_cutoffs, F.expr("stratum <=> own"), "left")
        .withColumn("failed_rules", F.array_compact(F.array(*failed_rules)))
        .select(passthrough_col, *SIGNALS, "base_failed", "failed_rules")
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
    )


def _cutoff_grid(rule: Rule) -> list[float]:
    return np.linspace(rule.lenient, rule.strict, LEVELS).round(4).tolist()


def _first_rejecting_levels() -> Column:
    """Return the first level of each sweep that rejects a document, or ``LEVELS`` if none does."""

    def count_passed_levels(rule: Rule) -> Column:
        ratio = F.try_divide(rule.count, rule.per)
        return F.size(
            F.filter(F.lit(_cutoff_grid(rule)), lambda cutoff: ratio <= cutoff)
        )

    levels = {name: count_passed_levels(rule) for name, rule in RULES.items()}
    return F.array(
        *(
            F.least(*(levels[n] for n in RULES if n != excluded))
            for excluded in _RULE_SWEEPS
        )
    )


def _choose_level(
    counts: pd.DataFrame, max_false_rejection: float, alpha: float
) -> pd.DataFrame:
    rejected = np.zeros((len(_RULE_SWEEPS), LEVELS + 1, 2), np.int64)
    rejected[counts["ladder"], counts["level"]] = counts[["good", "bad"]]
    good_rejected, bad_rejected = np.moveaxis(rejected.cumsum(axis=1), 2, 0)
    n_good = good_rejected[0, -1]
    n_bad = bad_rejected[0, -1]
    bounds = {
        events: binomial_upper_bound(events, n_good, alpha)
        for events in np.unique(
            good_rejected[good_rejected <= max_false_rejection * n_good]
        )
    }
    candidates = [
        idx
        for idx in np.ndindex(len(_RULE_SWEEPS), LEVELS)
        if bounds.get(good_rejected[idx], 1) <= max_false_rejection
    ]

    result = [None] * len(RULES), n_good, 0, n_bad, 0, 0.0
    max_gain = max(
        (bad_rejected[idx] - good_rejected[idx] for idx in candidates), default=-1
    )
    if max_gain >= 0:
        # On ties, take the middle level to maximise the margin against both error types.
        best = [
            idx
            for idx in candidates
            if bad_rejected[idx] - good_rejected[idx] == max_gain
        ]
        best = [idx for idx in best if idx[0] == best[0][0]]
        idx = sweep, level = best[len(best) // 2]
        cutoffs = [
            None if n == _RULE_SWEEPS[sweep] else _cutoff_grid(RULES[n])[level]
            for n in RULES
        ]
        result = (
            cutoffs,
            n_good,
            good_rejected[idx],
            n_bad,
            bad_rejected[idx],
            bounds[good_rejected[idx]],
        )
    return pd.DataFrame([(counts["stratum"].iloc[0], *result)])
