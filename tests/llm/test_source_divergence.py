"""Test the source audit against a dense Python reference and SQL. Small corpora are synthetic."""

import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfmart.llm import (
    queries,
    queries_sql,
    source_divergence,
    sparse_sums,
    term_counts,
)
from shelfmart.llm.source_divergence import audit_sources
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    generate_random_texts,
    to_sorted_tuples,
)


def table(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    return docs.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "term", "terms", "vector"], F.lit("extra"))
    )


def reference_audit(rows, min_docs, top_terms=10):
    def tokenize(text):
        lowered = (text or "").encode().lower().decode()
        return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    def compute_smoothed_frequencies(counts, vocabulary):
        total = sum(counts[term] + 2 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}

    def distance(p, q):
        return (p - q) ** 2 // (p + q)

    result = []
    for lang in {row[0] or "" for row in rows}:
        docs = [
            (source or "", tokenize(text))
            for doc_lang, source, text in rows
            if (doc_lang or "") == lang
        ]
        doc_freq = Counter(term for _, doc in docs for term in set(doc))
        vocabulary = [term for term in doc_freq if doc_freq[term] >= min_docs]
        counts = {
            s: Counter(t for doc_source, doc in docs if doc_source == s for t in doc)
            for s, _ in docs
        }
        q = compute_smoothed_frequencies(sum(counts.values(), Counter()), vocabulary)
        source_freqs = {
            source: compute_smoothed_frequencies(source_counts, vocabulary)
            for source, source_counts in counts.items()
        }
        for source, p in source_freqs.items():
            pair_distances = {
                s: sum(distance(p[t], source_freqs[s][t]) for t in vocabulary)
                for s in source_freqs
            }
            del pair_distances[source]
            term_scores = {
                t: distance(p[t], q[t])
                for t in vocabulary
                if counts[source][t] and p[t] > q[t]
            }
            for part, scores, limit in (
                ("pair", pair_distances, None),
                ("term", term_scores, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda item: (-item[1], item[0].encode())
                )
                result += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked[:limit], 1)
                ]
    return to_sorted_tuples(result)


@pytest.fixture(scope="module")
def mixed_rows():
    rng = random.Random(3)
    parts = [
        "ab",
        "AB",
        "c",
        "É",
        "é",
        "￮",
        "😀",
        "\xa0",
        " ",
        " ",
        " ",
        "7",
        "_",
        "\n",
        "@[",
    ]
    sources = [None, "", "web", "Web", "ü", *"abcdef"]
    rows = [
        (rng.choice(["en", "en", "EN", None]), rng.choice(sources), text)
        for text in generate_random_texts(400, parts)
    ]
    rows += [
        ("en", "silent", None),
        ("en", "digits", "12 34"),
        ("few", "a", "x"),
        ("few", "b", ""),
    ]
    return rows + [("unkept", f"s{n % 2}", "z" * n) for n in range(8)] + rows[:20]


def test_counts_distances_and_tie_breaking_match_reference(
    spark, mixed_rows, monkeypatch
):
    monkeypatch.setattr(sparse_sums, "BLOCK_BITS", 3)
    original_vector_sums = term_counts._vector_sums
    calls = []
    monkeypatch.setattr(
        term_counts,
        "_vector_sums",
        lambda *args: calls.append(1) or original_vector_sums(*args),
    )
    assert to_sorted_tuples(
        audit_sources(table(spark, mixed_rows), 3)
    ) == reference_audit(mixed_rows, 3)
    assert len(calls) == 4


def test_tiling_blocking_and_large_vocabulary_fallback_match_reference(
    spark, mixed_rows, monkeypatch
):
    monkeypatch.setattr(source_divergence, "SOURCES_PER_TILE", 3)
    monkeypatch.setattr(source_divergence, "TERMS_PER_BLOCK", 16)
    monkeypatch.setattr(term_counts, "PROBE_STRIDE", 1)
    monkeypatch.setattr(term_counts, "MAX_VECTORIZERS", 2)
    monkeypatch.setattr(term_counts, "MAX_VECTORIZED_TERMS", 5)
    monkeypatch.setattr(term_counts, "_vector_sums", None)
    assert to_sorted_tuples(
        audit_sources(table(spark, mixed_rows), 2, 4)
    ) == reference_audit(mixed_rows, 2, 4)


def test_audit_handles_edge_cases_and_very_long_texts(spark):
    rows = [
        ("en", f"s{index % 3}", text) for index, (_, text) in enumerate(EDGE_CASE_ROWS)
    ]
    assert to_sorted_tuples(audit_sources(table(spark, rows), 1)) == reference_audit(
        rows, 1
    )
    assert audit_sources(table(spark, [])).isEmpty()


def test_smoothed_frequency_is_exact_for_large_counts(spark):
    counts = spark.range(1).selectExpr(
        f"{10**15 - 3} AS n", f"{10**15 - 2} AS total", "1 n_terms"
    )
    assert (
        counts.select(source_divergence._smoothed_frequency("n", "total")).first()[0]
        == 10**9
    )


def test_source_divergence_query_matches_duckdb(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        expected = connection.sql(queries_sql.SOURCE_DIVERGENCE).fetchall()
    assert expected and to_sorted_tuples(
        queries.source_divergence(spark, medium_dir)
    ) == to_sorted_tuples(expected)
