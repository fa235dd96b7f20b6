"""Language identification using kernel ridge regression on character n-grams.

Each text is compared with a few hundred *landmark* texts using a string kernel (``string_kernel``).
The Nyström method uses these to approximate the full training set, reducing the fit to one small
linear system with a one-vs-rest column per language. Scoring runs map-side as two matrix products
per batch and needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.arrays import lists_to_ragged, struct_array
from shelfmart.llm.frames import (
    batch_udf,
    broadcast_if_small,
    expand_struct,
    select_texts,
)
from shelfmart.llm.string_kernel import Landmarks, ngram_sets
from shelfmart.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# Landmark kernel eigenvalues below this threshold are treated as rounding noise.
_SMALLEST_EIGENVALUE = 1e-8


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose ``weights`` have a row per landmark and a column per language."""

    languages: tuple[str, ...]
    landmarks: Landmarks
    weights: np.ndarray
    longest: int

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return raw scores per text and language, fitted to 1 for a match and 0 otherwise."""
        return self.landmarks.kernel(ngram_sets(texts, self.longest)) @ self.weights

    def predict(self, texts: pa.Array) -> pa.StructArray:
        scores = self.outputs(texts)
        predictions = pa.array(self.languages).take(scores.argmax(axis=1))
        return struct_array(lang_pred=predictions, score=scores.max(axis=1).clip(0, 1))


def train_language_model(
    docs: DataFrame,
    max_rows: int = 8_000,
    n_landmarks: int = 256,
    longest: int = 4,
    ridge: float = 0.01,
) -> LanguageModel | None:
    """Fit a model on the ``text`` and ``lang`` of at most ``max_rows`` distinct texts.

    Texts are sampled by hash and roughly balanced across languages where there is enough data.
    The first ``n_landmarks`` become the landmarks. Rows with a null language or no letters are
    ignored; returns ``None`` if no rows remain. A text labelled with two languages counts for
    both. Only the sample's kernel values and the landmarks' n-grams are collected to the driver.
    """
    ngram_udf = batch_udf(
        lambda texts: ngram_sets(texts, longest).to_list_array(), "array<int>"
    )
    with scratch_scope():
        sampled_texts = _sample_by_language(docs, max_rows)
        sample = materialize(
            sampled_texts.select("draw", "lang", ngram_udf("text").alias("grams"))
        )
        landmark_rows = (
            sample.orderBy("draw", "lang").limit(min(n_landmarks, max_rows)).toArrow()
        )
        if not len(landmark_rows):
            return None
        landmark_sets = lists_to_ragged(landmark_rows["grams"].combine_chunks())
        landmarks = Landmarks.of(landmark_sets)
        kernel_rows = sample.select(
            "draw", "lang", _kernel_row(landmarks).alias("kernel")
        )
        rows = (
            materialize(kernel_rows).orderBy("draw", "lang").limit(max_rows).toArrow()
        )

    languages = tuple(sorted(rows["lang"].unique().to_pylist()))
    targets = np.equal.outer(rows["lang"].to_numpy(), np.array(languages, object))
    kernel = lists_to_ragged(rows["kernel"].combine_chunks()).values.reshape(
        len(rows), -1
    )
    weights = nystroem_ridge(kernel, landmarks.kernel(landmark_sets), targets, ridge)
    return LanguageModel(languages, landmarks, weights, longest)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and ``score`` from 0 to 1.

    The full text is the only input. Null texts and texts without letters get ``und`` and a score
    of 0, as do all texts if ``model`` is ``None``. Ties are broken by language name. Duplicate
    rows and null ids are preserved, and empty input gives an empty result. A task needs about
    40 bytes per character of its longest text.
    """
    texts = select_texts(docs)
    defaults = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
    if model is None:
        return texts.select("doc_id").withColumns(defaults)
    predict = batch_udf(model.predict, "lang_pred string, score double")
    scored = texts.select(
        "doc_id", _has_letter().alias("has_letter"), expand_struct(predict("text"))
    )
    output_cols = {
        c: F.when(scored.has_letter, scored[c]).otherwise(defaults[c]) for c in defaults
    }
    return scored.withColumns(output_cols).drop("has_letter")


def nystroem_ridge(
    kernel: np.ndarray, landmark_kernel: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit a kernel ridge regression to each column of ``targets`` and return the landmark weights.

    Whitening the kernel rows with the landmark kernel reduces the problem to ordinary ridge
    regression and keeps it solvable when some landmarks are near-duplicates.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    is_significant = eigenvalues > _SMALLEST_EIGENVALUE
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    features = kernel @ whitening
    regularised_gram = features.T @ features + ridge * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(regularised_gram, features.T @ targets)


def _sample_by_language(docs: DataFrame, max_rows: int) -> DataFrame:
    """Return a stratified sample of about ``max_rows`` distinct texts with ``lang`` and ``draw``.

    ``draw`` approximates a text's rank by hash within its language, so a single threshold samples
    all languages evenly without a sort.
    """
    text_hash = F.xxhash64("text")
    labelled = select_texts(docs, F.col("lang").cast("string")).where(
        "lang IS NOT NULL"
    )
    labelled = labelled.where(_has_letter())
    distinct_count = F.approx_count_distinct(text_hash).alias("n_texts")
    language_counts = materialize(labelled.groupBy("lang").agg(distinct_count))
    rows_per_language = max(max_rows / max(language_counts.count(), 1), 1)
    return (
        labelled.join(broadcast_if_small(language_counts), "lang")
        .withColumn("draw", (text_hash / 2.0**64 + 0.5) * F.col("n_texts"))
        .where(F.col("draw") <= rows_per_language)
        .select("draw", "lang", "text")
        .distinct()
    )


def _kernel_row(landmarks: Landmarks) -> Column:
    def compute_kernel_rows(sets: pa.Array) -> pa.Array:
        return pa.array(list(landmarks.kernel(lists_to_ragged(sets))))

    return batch_udf(compute_kernel_rows, "array<double>")("grams")


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")
