import io
import math
import random
import re
from collections import Counter
from contextlib import redirect_stdout

import numpy as np
import pytest

from shelfmart.llm import frames, quality_rules, queries
from shelfmart.llm.arrays import Ragged
from shelfmart.llm.inputs import read_labels
from shelfmart.llm.ordinal import ConvergenceWarning, SparseRows, fit_ordinal
from shelfmart.llm.quality_model import grade_documents, train_quality_model
from shelfmart.llm.quality_rules import (
    apply_rules,
    binomial_upper_bound,
    calibrate_cutoffs,
    drop_low_quality,
)
from shelfmart.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_random_texts,
    to_sorted_tuples,
    generate_text,
    read_stored_rows,
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    counts = (
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return len(words), *counts, len(repeated_positions), base_failed


def reference_ratios(text):
    """Return the ratio that each quality rule compares with its cutoff."""
    words = text.split()
    lines = [line for line in text.split("\n") if line.split()]
    n_words, word_chars, n_symbols, n_dup_lines, *_ = reference_counts(text)
    return {
        "symbols": n_symbols / n_words,
        "duplicate_lines": n_dup_lines / len(lines),
        "shouting": sum(word.isupper() and len(word) > 1 for word in words) / n_words,
        "letterless_words": sum(not any(map(str.isalpha, word)) for word in words)
        / n_words,
        "stutter": sum(a == b for a, b in zip(words, words[1:])) / n_words,
        "long_words": word_chars / n_words,
        "short_words": n_words / word_chars,
    }


def is_rejected(ratios, cutoffs):
    return any(ratios[name] > cutoff for name, cutoff in cutoffs.items())


def reference_cutoff_selection(good_ratios, bad_ratios, n_strata):
    """Grid-search rule subsets and strictness levels, with a binomial test on false rejections."""
    rules = quality_rules.RULES
    n_levels = quality_rules.LEVELS
    alpha = 0.05 / (n_strata * (len(rules) + 1))
    n = len(good_ratios)
    candidates = []
    for excluded_rule in (None, *rules):
        for level in range(n_levels):
            cutoffs = {
                name: round(
                    rule.lenient
                    + (rule.strict - rule.lenient) * level / (n_levels - 1),
                    4,
                )
                for name, rule in rules.items()
                if name != excluded_rule
            }
            false_rejections, true_rejections = (
                sum(is_rejected(r, cutoffs) for r in group)
                for group in (good_ratios, bad_ratios)
            )
            p_value = sum(
                math.comb(n, k) * 0.05**k * 0.95 ** (n - k)
                for k in range(false_rejections + 1)
            )
            if p_value <= alpha:
                candidates.append(
                    (
                        true_rejections - false_rejections,
                        excluded_rule,
                        (cutoffs, false_rejections, true_rejections),
                    )
                )
    best_gain, best_excluded_rule, _ = max(
        candidates, key=lambda candidate: candidate[0]
    )
    ties = [
        selection
        for *key, selection in candidates
        if key == [best_gain, best_excluded_rule]
    ]
    return ties[len(ties) // 2]


def generate_noisy_text(seed, max_noise_rate):
    """Generate text with one type of word noise at a random rate up to ``max_noise_rate``."""
    rng = random.Random(seed)
    noise_fns = [
        str.upper,
        "{}#".format,
        "{0} {0}".format,
        lambda word: str(rng.randrange(9999)),
    ]
    add_noise = rng.choice(noise_fns)
    noise_rate = max_noise_rate * rng.random() ** 2
    return " ".join(
        add_noise(w) if rng.random() < noise_rate else w
        for w in generate_text(seed, 53).split()
    )


def shuffled_columns(frame):
    with redirect_stdout(io.StringIO()) as plan:
        frame.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_counts_match_reference_on_edge_cases(spark, odd_labels):
    parts = [
        "a ",
        "b ",
        "a b c d e f g h ",
        "\n",
        "\r\n",
        " \n",
        "é🙂 ",
        "#<",
        " ",
        "\x1c",
        "\t",
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(generate_random_texts(600, parts), 100))
    rows += [
        (90, generate_text(1, 19)),
        (91, generate_text(1, 20)),
        (92, f"{generate_text(1, 51)} {generate_text(1, 9)}"),
    ]
    docs = make_documents_df(spark, rows)
    calibration = calibrate_cutoffs(docs, odd_labels)
    expected = [
        (i, *(counts := reference_counts(text or "")), not counts[-1])
        for i, text in rows
    ]
    rule_results = apply_rules(docs, calibration)
    assert to_sorted_tuples(
        rule_results.select("doc_id", *COUNTS, "base_failed", "kept")
    ) == to_sorted_tuples(expected)

    filtered_docs = drop_low_quality(docs, calibration)
    assert filtered_docs.dtypes == docs.dtypes
    assert to_sorted_tuples(filtered_docs.select("doc_id")) == to_sorted_tuples(
        row[:1] for row in expected if row[-1]
    )


def test_empty_tables(odd_docs, no_docs, odd_labels):
    calibration = calibrate_cutoffs(no_docs, odd_labels)
    assert calibration.collect() == apply_rules(no_docs, calibration).collect() == []
    assert apply_rules(odd_docs, calibration).where("kept = base_failed").isEmpty()
    model = train_quality_model(
        no_docs, odd_labels.withColumnRenamed("quality", "grade"), 3
    )
    assert grade_documents(no_docs, model).collect() == []
    assert {
        row.tail_probability for row in grade_documents(odd_docs, model).collect()
    } == {0.5}


@pytest.mark.parametrize("events, trials", [(0, 59), (1, 10), (7, 300)])
def test_binomial_upper_bound_is_exact(events, trials):
    rate = binomial_upper_bound(events, trials, 0.01)
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert sum(terms) == pytest.approx(0.01)


def test_calibration_bounds_false_rejections_per_stratum(spark):
    """Cover symbol-heavy good code and a mostly bad forum stratum whose classes overlap."""
    rng, rows = random.Random(3), []
    symbol_ranges = {
        "prose": [(0, 2), (30, 60)],
        "code": [(60, 90), (60, 90)],
        "forum": [(0, 30), (0, 50)],
    }
    for doc_id in range(9000):
        kind = rng.choice(list(symbol_ranges))
        is_good = rng.random() < 0.3
        text = generate_text(doc_id, 50) + "#" * rng.randint(
            *symbol_ranges[kind][not is_good]
        )
        rows.append(
            (
                doc_id,
                text.upper() if kind == "code" and not is_good else text,
                kind,
                int(is_good),
            )
        )
    rows += [(9000 + n, generate_text(n, 50), "rare", 1) for n in range(20)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, kind string, quality int"
    )

    calibration = calibrate_cutoffs(docs, docs.where("doc_id % 2 = 0"), "kind")
    calibration_by_stratum = {row.stratum: row for row in calibration.collect()}
    assert set(calibration_by_stratum) == set(symbol_ranges)
    assert all(
        row.false_rejection_bound <= 0.05 for row in calibration_by_stratum.values()
    )
    assert calibration_by_stratum["code"].cutoffs[0] is None

    held_out = apply_rules(docs.where("doc_id % 2 = 1"), calibration, "kind").join(
        docs, "doc_id"
    )
    pass_rates = held_out.toPandas().groupby(["kind", "quality"])["kept"].mean()
    assert (
        pass_rates["prose", 0] == pass_rates["code", 0] == 0
        and pass_rates["forum", 0] < 0.7
    )
    assert pass_rates.xs(1, level="quality").min() >= 0.95


def test_cutoffs_and_filtered_documents_match_grid_search(spark):
    max_good_noise_rates = {"tidy": 0.1, "loose": 0.6, None: 0.3}
    rows = [
        (
            n,
            generate_noisy_text(n, max_noise_rate if n % 4 else 1),
            lang,
            int(n % 4 > 0),
        )
        for index, (lang, max_noise_rate) in enumerate(max_good_noise_rates.items())
        for n in range(index * 600, (index + 1) * 600)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, quality int"
    )
    calibration = calibrate_cutoffs(docs, docs)

    expected_calibration, expected_ids = [], []
    for stratum in max_good_noise_rates:
        stratum_rows = [
            (n, reference_ratios(text), label)
            for n, text, lang, label in rows
            if lang == stratum
        ]
        good_ratios, bad_ratios = (
            [ratios for _, ratios, label in stratum_rows if label == target]
            for target in (1, 0)
        )
        cutoffs, false_rejections, true_rejections = reference_cutoff_selection(
            good_ratios, bad_ratios, len(max_good_noise_rates)
        )
        ordered_cutoffs = [cutoffs.get(name) for name in quality_rules.RULES]
        expected_calibration.append(
            (
                stratum,
                ordered_cutoffs,
                len(good_ratios),
                false_rejections,
                len(bad_ratios),
                true_rejections,
            )
        )
        expected_ids += [
            (n,) for n, ratios, _ in stratum_rows if not is_rejected(ratios, cutoffs)
        ]
    assert len({str(row[1]) for row in expected_calibration}) == 3
    assert to_sorted_tuples(
        calibration.drop("false_rejection_bound")
    ) == to_sorted_tuples(expected_calibration)
    assert to_sorted_tuples(
        drop_low_quality(docs, calibration).select("doc_id")
    ) == to_sorted_tuples(expected_ids)


def test_small_stratum_does_not_use_cutoffs_from_other_strata(spark):
    rows = [
        (n, generate_text(n, 50) + "#" * 60 * (n < 120), f"lang{n % 12}", n >= 120)
        for n in range(900)
    ]
    rows += [
        (n, generate_text(n, 50) + "#" * 60, "code", n < 910 or None)
        for n in range(900, 1100)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, quality boolean"
    )
    filtered_docs = drop_low_quality(docs, calibrate_cutoffs(docs, docs))
    assert filtered_docs.where("lang = 'code'").count() == 200


def test_cutoffs_are_unchanged_when_labels_exceed_broadcast_limit(
    spark, monkeypatch, setting
):
    docs = make_documents_df(
        spark, [(n, generate_text(n, 30) + "#" * 40 * (n < 30)) for n in range(500)]
    )
    label_rows = [(n, int(n >= 30)) for n in range(400)] + [(50, 1)] * 200
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    expected = calibrate_cutoffs(docs, labels).collect()
    assert sum(row.n_good for row in expected) == 370

    materialized_dfs = []
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(
        quality_rules,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    assert to_sorted_tuples(calibrate_cutoffs(docs, labels)) == to_sorted_tuples(
        expected
    )
    shuffled = set().union(*map(shuffled_columns, materialized_dfs))
    assert "n_words" in shuffled and "text" not in shuffled


def test_quality_verdicts_query_matches_reference_and_labels(spark, medium_dir):
    rule_results = queries.quality_verdicts(spark, medium_dir)
    rows = read_stored_rows(medium_dir, "documents", "doc_id", "text")
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert to_sorted_tuples(
        rule_results.select("doc_id", *COUNTS, "base_failed")
    ) == to_sorted_tuples(expected)
    labelled = rule_results.where("NOT base_failed").join(
        read_labels(spark, medium_dir), "doc_id"
    )
    pass_rates = labelled.toPandas().groupby("quality")["kept"].mean()
    assert pass_rates[0] < 0.25 and pass_rates[1] > 0.99


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = [1.5, -1, 0]
    thresholds = [-2, 0, 0.5, 3]
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    columns = Ragged(
        np.tile([0, 1, 2], len(features)), np.arange(len(features) + 1) * 3
    )
    model = fit_ordinal(
        SparseRows(columns, features.ravel()), grades, 5, 3, penalty=0.01
    )
    assert model.weights == pytest.approx(weights, abs=0.06)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)


def test_ordinal_fit_matches_coordinate_search_of_likelihood():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(150, 2))
    grades = np.searchsorted(
        [-1, 1], features @ [1, -2] + rng.logistic(size=len(features))
    )

    def loss(params):
        tail_probs = 1 / (1 + np.exp(params[2:] - (features @ params[:2])[:, None]))
        likelihoods = -np.diff(tail_probs, prepend=1, append=0)[
            np.arange(len(grades)), grades
        ]
        return 1.5 * params[:2] @ params[:2] - np.log(likelihoods.clip(1e-300)).sum()

    best, step = np.array([0.0, 0, -1, 1]), 0.5
    while step > 1e-5:
        candidate = min(
            [best, *(best + step * np.vstack([np.eye(4), -np.eye(4)]))], key=loss
        )
        best, step = candidate, step / 2 if candidate is best else step
    columns = Ragged(np.tile([0, 1], len(features)), np.arange(len(features) + 1) * 2)
    model = fit_ordinal(SparseRows(columns, features.ravel()), grades, 3, 2, penalty=3)
    assert np.concatenate(model) == pytest.approx(best, abs=0.005)


@pytest.mark.filterwarnings("error")
def test_ordinal_fit_warns_only_when_max_steps_is_exhausted():
    values = np.linspace(-3, 3, 60)
    rows = SparseRows(Ragged(np.zeros(60, int), np.arange(61)), values)
    grades = np.searchsorted([-1, 1], values)
    converged = fit_ordinal(rows, grades, 3, 1, penalty=1)
    with pytest.warns(ConvergenceWarning, match="after 2 steps"):
        unconverged = fit_ordinal(rows, grades, 3, 1, penalty=1, max_steps=2)
    assert 0 < unconverged.weights[0] < converged.weights[0]


@pytest.mark.filterwarnings("error::shelfmart.llm.ordinal.ConvergenceWarning")
def test_held_out_grades_agree_with_labels(spark, medium_dir):
    graded = queries.quality_grades(spark, medium_dir).where("held_out")
    held_out = graded.join(read_labels(spark, medium_dir), "doc_id").toPandas()
    assert (held_out["kept"] == held_out["quality"]).mean() > 0.95
    mean_grades = held_out.groupby(["quality", "toxic"])["expected_grade"].mean()
    assert mean_grades[0, 0] < mean_grades[1, 1] < mean_grades[1, 0]


def test_grade_documents_handles_edge_cases(odd_docs, odd_labels):
    ratings = odd_labels.withColumnRenamed("quality", "grade")
    graded = grade_documents(
        odd_docs, train_quality_model(odd_docs, ratings, 4), 2
    ).collect()
    assert to_sorted_tuples(row[:1] for row in graded) == to_sorted_tuples(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(
        0 <= row.tail_probability <= 1 and 0 <= row.expected_grade <= 3
        for row in graded
    )
    assert len({row[1:] for row in graded if row.doc_id in (1, 2, 3)}) == 1
