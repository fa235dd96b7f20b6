"""Test the string kernel and its regression against reference versions on synthetic languages."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from shelfmart.llm import language_id, queries
from shelfmart.llm.language_id import (
    identify_languages,
    nystroem_ridge,
    train_language_model,
)
from shelfmart.llm.string_kernel import Landmarks, ngram_sets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_random_texts,
    to_sorted_tuples,
    read_stored_rows,
)

ALPHABETS = {"north": "aeiktsn", "south": "aoulmrñ", "east": "aиксмйя"}


def generate_sentence(lang, seed, n_words=8):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(ALPHABETS[lang], k=4)) for _ in range(n_words))


def make_labelled_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, "doc_id long, text string, lang string")


def reference_kernel(texts, other_texts, max_n=4):
    def extract_ngrams(text):
        normalized = regex.sub(r"[^\p{L}\p{M}]+", " ", f" {text.lower()} ")
        sizes = range(1, max_n + 1)
        return {
            normalized[i : i + n] for n in sizes for i in range(len(normalized) - n + 1)
        }

    rows = list(map(extract_ngrams, texts))
    columns = list(map(extract_ngrams, other_texts))
    return np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in columns] for a in rows]
    )


def test_kernel_counts_shared_ngrams_of_every_length():
    texts = [
        "",
        "7",
        *generate_random_texts(600, ["a", "B", "É", "漢", " ", ", ", "\n"], longest=12),
    ]
    landmarks = Landmarks.of(ngram_sets(pa.array(texts[:21]), 4))
    kernel = landmarks.kernel(ngram_sets(pa.array(texts), 4))
    assert kernel == pytest.approx(reference_kernel(texts, texts[:21]))


def test_ngram_extraction_does_not_truncate_long_texts():
    ngrams = ngram_sets(pa.array(["ab " * 500_000, "ab " * 500_000 + "z"]), 1)
    assert ngrams.lengths.tolist() == [3, 4]


def test_fit_matches_exact_kernel_ridge_when_all_texts_are_landmarks(spark):
    rows = [
        (generate_sentence(lang, seed, 1), lang)
        for lang in ALPHABETS
        for seed in range(9)
    ]
    model = train_language_model(make_labelled_df(spark, rows), ridge=0.5)
    texts = [text for text, _ in rows]
    held_out = [generate_sentence(lang, "new", 2) for lang in ALPHABETS]
    targets = np.array(
        [[lang == name for name in model.languages] for _, lang in rows], float
    )
    weights = np.linalg.solve(
        reference_kernel(texts, texts) + 0.5 * np.eye(len(rows)), targets
    )
    assert model.outputs(pa.array(held_out)) == pytest.approx(
        reference_kernel(held_out, texts) @ weights
    )


def test_nystroem_ridge_solves_reduced_problem_with_duplicate_landmark():
    texts = [generate_sentence(lang, seed) for seed in range(20) for lang in ALPHABETS]
    kernel = reference_kernel(texts, texts[:9])
    targets = np.tile(np.eye(3), (20, 1))
    weights = np.linalg.solve(kernel.T @ kernel + 0.1 * kernel[:9], kernel.T @ targets)
    landmark_idx = [*range(9), 0]
    fitted_weights = nystroem_ridge(
        kernel[:, landmark_idx], kernel[landmark_idx][:, landmark_idx], targets, 0.1
    )
    assert kernel[:, landmark_idx] @ fitted_weights == pytest.approx(kernel @ weights)


def test_training_sample_is_bounded_deduplicated_and_includes_rare_languages(
    spark, monkeypatch
):
    rows = [(generate_sentence("north", seed), "north") for seed in range(3_000)]
    rows += [(generate_sentence("south", seed % 15), "south") for seed in range(3_000)]
    rows += [(generate_sentence("east", seed), "east") for seed in range(5)]
    class_counts = []

    def spy_nystroem_ridge(kernel, landmark_kernel, targets, ridge):
        class_counts.extend(targets.sum(axis=0))
        return nystroem_ridge(kernel, landmark_kernel, targets, ridge)

    monkeypatch.setattr(language_id, "nystroem_ridge", spy_nystroem_ridge)
    model = train_language_model(
        make_labelled_df(spark, rows), max_rows=90, n_landmarks=24
    )
    assert class_counts[0] == 5 and class_counts[2] == 15 and sum(class_counts) <= 90
    held_out = [(generate_sentence(lang, "new"), None) for lang in ALPHABETS]
    predictions = to_sorted_tuples(
        identify_languages(make_labelled_df(spark, held_out), model)
    )
    assert [lang for _, lang, _ in predictions] == list(ALPHABETS)


def test_identify_languages_handles_edge_cases(odd_docs, no_docs):
    model = train_language_model(odd_docs)
    result = identify_languages(odd_docs, model)
    expected = [
        (i, "en" if regex.search(r"\p{L}", text or "") else "und")
        for i, text in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(result.drop("score")) == to_sorted_tuples(expected)
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in result.collect())
    assert identify_languages(no_docs, model).isEmpty()


def test_language_is_undetermined_without_labelled_texts(odd_docs, no_docs):
    assert train_language_model(no_docs) is None
    assert train_language_model(odd_docs.withColumn("lang", F.lit(None))) is None
    expected = [(doc_id, "und", 0.0) for doc_id, _ in EDGE_CASE_ROWS]
    assert to_sorted_tuples(identify_languages(odd_docs, None)) == to_sorted_tuples(
        expected
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    true_labels = dict(read_stored_rows(medium_dir, "documents", "doc_id", "lang"))
    result = to_sorted_tuples(queries.document_languages(spark, medium_dir))
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, is_held_out, _, _ in result
    )
    is_correct = [
        lang == true_labels[doc_id]
        for doc_id, is_held_out, lang, _ in result
        if is_held_out
    ]
    assert len(result) == len(true_labels) and np.mean(is_correct) >= 0.98

    masked_lang = F.expr("if(crc32(string(doc_id)) % 3 = 1, 'hidden', lang)")
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").withColumn(
        "lang", masked_lang
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    masked_result = to_sorted_tuples(queries.document_languages(spark, str(tmp_path)))
    assert [row[:3] for row in masked_result] == [row[:3] for row in result]
    assert [row[3] for row in masked_result] == pytest.approx(
        [row[3] for row in result]
    )
