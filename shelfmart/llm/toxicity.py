"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick on normalised text.

A text's *density* is its total match weight per hundred words. Matches inside an exception
phrase are ignored. A logistic calibrator maps the density to a score.
"""

from collections.abc import Collection, Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.arrays import Ragged, struct_array
from shelfmart.llm.folding import TextNormaliser, build_accent_table
from shelfmart.llm.frames import (
    batch_udf,
    expand_struct,
    sample_labelled_documents,
    select_texts,
)
from shelfmart.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from shelfmart.sources.scratch import materialize

# Initial weights for common English abusive terms. A trailing ``*`` marks a prefix match.
SEED_TERMS = {
    **{"idiot*": 0.9, "moron*": 0.9, "imbecile*": 0.9, "cretin*": 0.9, "dumbass*": 0.9},
    **{"asshole*": 1.0, "bastard*": 0.9, "bitch*": 1.0, "fuck*": 1.0, "shit*": 0.8},
    **{
        "scum": 0.8,
        "scumbag*": 0.9,
        "stupid": 0.7,
        "loser*": 0.7,
        "jerk": 0.6,
        "dumb": 0.5,
    },
    **{
        "worthless": 0.5,
        "pathetic": 0.5,
        "disgusting": 0.5,
        "trash": 0.4,
        "garbage": 0.3,
    },
    **{"shut up": 0.6, "go to hell": 0.9, "hate you": 0.8, "kill yourself": 1.0},
}

# Harmless phrases that contain a lexicon term.
EXCEPTIONS = (
    *(
        "idiot proof",
        "idiot savant",
        "bastard file",
        "shitake",
        "pond scum",
        "soap scum",
    ),
    *(
        "jerk chicken",
        "knee jerk",
        "dumb terminal",
        "losers bracket",
        "pathetic fallacy",
    ),
    *("trash can", "trash bin", "trash bag", "trash collection", "garbage collection"),
)

# Smoothing added to the word count, so one match does not inflate a very short text's density.
PRIOR_WORDS = 50
STEM_LENGTHS = range(4, 9)
FOLDS = 3

# Minimum weight (scaled excess over the base toxic rate) of a learned term, and the z-score of
# the lower confidence bound it is computed from.
MIN_WEIGHT, SIGMAS = 0.3, 2.5

# Fallback when there are too few labels to fit: a density of 0.5 scores about 0.5.
_DEFAULT_CALIBRATOR = OrdinalModel(np.array([7.0]), np.array([5.0]))
_MIN_CALIBRATION_EXAMPLES = 10


class Lexicon:
    """Matcher for weighted, normalised patterns, in which a space marks a word boundary.

    An unaccented pattern also matches accented text. An accented pattern must match exactly.
    """

    def __init__(self, weights: Mapping[str, float], exceptions: Collection[str]):
        self._weights = {**weights, **dict.fromkeys(exceptions)}
        self._accents = build_accent_table()
        self._automaton = ahocorasick.Automaton()
        for unaccented in {
            pattern.translate(self._accents) for pattern in self._weights
        }:
            self._automaton.add_word(unaccented, unaccented)
        self._automaton.make_automaton()

    def measure(self, normalised_texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the match count and density of each text."""
        matches = [self._matches(text) for text in normalised_texts]
        n_words = np.array([text.count(" ") + bool(text) for text in normalised_texts])
        density = (
            100
            * np.array([sum(weights) for weights in matches])
            / (n_words + PRIOR_WORDS)
        )
        return np.array([len(weights) for weights in matches]), density

    def _matches(self, text: str) -> list[float]:
        """Return the weight of the longest match starting at each word, excluding exceptions."""
        text = f" {text} "
        weights = {}
        excluded_positions = set()
        matches = (
            self._automaton.iter(text.translate(self._accents)) if self._weights else ()
        )
        for last, unaccented in matches:
            start = last + 1 - len(unaccented)
            weight = self._weights.get(
                text[start : last + 1], self._weights.get(unaccented, 0.0)
            )
            if weight is None:
                excluded_positions.update(range(start, last))
            elif weight:
                weights[start] = weight
        return [
            weight
            for start, weight in weights.items()
            if start not in excluded_positions
        ]


class ToxicityModel(NamedTuple):
    folder: TextNormaliser
    lexicon: Lexicon
    curve: OrdinalModel

    def score(self, texts: pa.Array) -> pa.Array:
        n_matches, density = self.lexicon.measure(self.folder.fold(texts))
        score = self.curve.tails(_calibration_features(density))[:, 0]
        return struct_array(score=score, n_matches=n_matches, density=density)


def build_lexicon_model(
    terms: Mapping[str, float] = SEED_TERMS, exceptions: Collection[str] = EXCEPTIONS
) -> ToxicityModel:
    """Build a model from the given terms and the default calibrator. Requires no labels."""
    normaliser = TextNormaliser()
    weights = dict(zip(_build_patterns(normaliser, terms), terms.values()))
    return ToxicityModel(
        normaliser,
        Lexicon(weights, _build_patterns(normaliser, exceptions)),
        _DEFAULT_CALIBRATOR,
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Mapping[str, float] = SEED_TERMS,
    exceptions: Collection[str] = EXCEPTIONS,
    max_rows: int = 20_000,
) -> ToxicityModel:
    """Train a model that extends the seed terms with words and stems predictive of ``toxic``.

    Terms in any language are learned from at most ``max_rows`` labelled documents. Texts are
    deduplicated, and rows with null ids or labels are dropped. The calibrator is fitted on
    out-of-fold densities. If either class has fewer than ten examples, the default calibrator
    is used, as in ``build_lexicon_model``.
    """
    normaliser = TextNormaliser()
    normalise_udf = batch_udf(
        lambda texts: pa.array(normaliser.fold(texts), pa.string()), "string"
    )
    sample = materialize(
        sample_labelled_documents(docs, labels, "toxic", max_rows).select(
            "label",
            normalise_udf("text").alias("folded"),
            F.pmod(F.xxhash64("text"), F.lit(FOLDS)).alias("fold"),
        )
    )
    seed_weights = dict(
        zip(_build_patterns(normaliser, seed_terms), seed_terms.values())
    )
    learned_terms = sorted(_learn_terms(sample).collect())
    *out_of_fold_lexicons, lexicon = (
        Lexicon(
            seed_weights
            | {
                term: weights[n]
                for term, weights in learned_terms
                if weights[n] >= MIN_WEIGHT
            },
            _build_patterns(normaliser, exceptions),
        )
        for n in range(FOLDS + 1)
    )

    @F.arrow_udf("double")
    def out_of_fold_density(texts: pa.Array, folds: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), folds.to_pylist())
        return pa.array(
            [out_of_fold_lexicons[fold].measure([text])[1][0] for text, fold in pairs]
        )

    examples = sample.select(
        out_of_fold_density("folded", "fold").alias("density"), "label"
    ).toArrow()
    examples = examples.sort_by([("density", "ascending"), ("label", "ascending")])
    is_toxic = (examples["label"].to_numpy() > 0).astype(np.int64)
    if np.bincount(is_toxic, minlength=2).min() < _MIN_CALIBRATION_EXAMPLES:
        return ToxicityModel(normaliser, lexicon, _DEFAULT_CALIBRATOR)
    calibrator = fit_ordinal(
        _calibration_features(examples["density"].to_numpy()),
        is_toxic,
        2,
        1,
        penalty=0.01,
    )
    return ToxicityModel(normaliser, lexicon, calibrator)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_matches`` and ``density`` for each row.

    Null or empty text is scored as having no matches. Null and duplicate ids are passed
    through, and empty input gives an empty result. Requires no shuffle.
    """
    score_udf = batch_udf(model.score, "score double, n_matches long, density double")
    return select_texts(docs).select("doc_id", expand_struct(score_udf("text")))


def _build_patterns(normaliser: TextNormaliser, terms: Collection[str]) -> list[str]:
    normalised = normaliser.fold(pa.array(list(terms), pa.string()))
    if "" in normalised:
        raise ValueError("every term and exception must hold a letter")
    return [
        f" {word}" if term.endswith("*") else f" {word} "
        for term, word in zip(terms, normalised)
    ]


def _calibration_features(density: np.ndarray) -> SparseRows:
    columns = Ragged(np.zeros(len(density), np.int64), np.arange(len(density) + 1))
    return SparseRows(columns, np.sqrt(density))


def _learn_terms(sample: DataFrame) -> DataFrame:
    """Return each predictive ``term`` and its ``weights``: per held-out fold, then on all rows."""
    splits = range(FOLDS + 1)
    counts = {f"all_{n}": F.count_if(F.col("fold") != n) for n in splits}
    counts |= {
        f"toxic_{n}": F.count_if((F.col("fold") != n) & (F.col("label") > 0))
        for n in splits
    }
    agg_exprs = [count.alias(name) for name, count in counts.items()]
    totals = sample.agg(*agg_exprs).first()
    base_rates = [totals[f"toxic_{n}"] / (totals[f"all_{n}"] + 1) for n in splits]

    whole_word = F.concat(F.lit(" "), "word", F.lit(" "))
    terms = F.array(
        whole_word, *(F.substring(whole_word, 1, 1 + n) for n in STEM_LENGTHS)
    )
    weights = (
        _term_weight(F.col(f"toxic_{n}"), F.col(f"all_{n}"), base_rates[n])
        for n in splits
    )
    return (
        sample.withColumn("word", F.explode(F.array_distinct(F.split("folded", " "))))
        .where("word != ''")
        .groupBy("word")
        .agg(*agg_exprs)
        .withColumn("term", F.explode(F.array_distinct(terms)))
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .select("term", F.array(*weights).alias("weights"))
        .where(F.array_max("weights") >= MIN_WEIGHT)
    )


def _term_weight(n_toxic: Column, n_docs: Column, base_rate: float) -> Column:
    """Return the Wilson lower bound on the toxic rate of documents containing a term.

    The bound is rescaled so that 0 is the base rate and 1 means every document is toxic.
    """
    variance = (
        n_toxic * (n_docs - n_toxic) / F.greatest(n_docs, F.lit(1)) + SIGMAS**2 / 4
    )
    lower_bound = (n_toxic + SIGMAS**2 / 2 - SIGMAS * F.sqrt(variance)) / (
        n_docs + SIGMAS**2
    )
    return (lower_bound - base_rate) / (1 - base_rate)
