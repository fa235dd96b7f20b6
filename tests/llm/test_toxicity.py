"""Toxicity scoring tests. All insults, plain or obfuscated, are synthetic test data."""

import math
import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfmart.llm import queries
from shelfmart.llm.inputs import read_labels
from shelfmart.llm.toxicity import (
    build_lexicon_model,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_random_texts,
    to_sorted_tuples,
    generate_text,
)


@pytest.fixture(scope="module")
def model():
    terms = {"idiot*": 1.0, "loser": 0.5, "ass": 1.0, "shut up": 1.0, "coño": 1.0}
    return build_lexicon_model(terms, ["idiot proof", "wild ass"])


@pytest.mark.parametrize(
    "text, n_matches",
    [
        ("IDIOT! Idiots, 1d10t id!ot idiot$$$", 5),
        ("іdіοt ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭 id​iot i̶d̶i̶o̶t", 5),
        ("a$$ @ss 1oser l0s3r loser loser", 6),
        ("ídíot coño cono", 2),
        ("shut \n... up", 1),
        ("class assembly closer losers 455 shut upstairs", 0),
        ("an idiot-proof pen for a wild ass, you idiot", 1),
    ],
)
def test_matching_handles_obfuscation_word_boundaries_and_exceptions(
    model, text, n_matches
):
    scored = model.score(pa.array(["a", text, "", "1", " b"]))
    assert scored.field("n_matches").to_pylist() == [0, n_matches, 0, 0, 0]


def test_score_depends_on_term_weight_and_text_length(model):
    texts = [
        f"idiot {generate_text(1, 20)}",
        f"loser {generate_text(1, 20)}",
        f"idiot {generate_text(1, 2000)}",
        "",
    ]
    scores = model.score(pa.array(texts)).field("score").to_pylist()
    assert 1 > scores[0] > scores[1] > 0.5 > scores[2] > scores[3] > 0


def test_learns_toxic_terms_from_labels_without_seed_terms(spark):
    def make_text(doc_id):
        insults = [
            f"zorgl{random.Random(doc_id + k).choice('aeiou')}{generate_text(doc_id, 1)}"
            for k in range(2)
        ]
        return " ".join(
            [generate_text(doc_id, 80), *(insults if doc_id % 5 == 0 else [])]
        )

    rows = [(doc_id, make_text(doc_id), int(doc_id % 5 == 0)) for doc_id in range(600)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    trained_model = train_toxicity_model(
        docs_df, docs_df.where("doc_id < 400"), seed_terms={}, max_rows=300
    )
    flagged_df = score_toxicity(docs_df.where("doc_id >= 400"), trained_model).where(
        "score >= 0.7"
    )
    assert sorted(row.doc_id for row in flagged_df.collect()) == list(
        range(400, 600, 5)
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, odd_labels):
    scored = score_toxicity(
        odd_docs, train_toxicity_model(odd_docs, odd_labels)
    ).collect()
    assert to_sorted_tuples(row[:1] for row in scored) == to_sorted_tuples(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(0 < row.score < 0.5 for row in scored)
    assert (
        score_toxicity(no_docs, train_toxicity_model(no_docs, odd_labels)).collect()
        == []
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scores_df = queries.toxicity_scores(spark, medium_dir)
    held_out = (
        scores_df.where("held_out")
        .join(read_labels(spark, medium_dir), "doc_id")
        .toPandas()
    )
    flag_rates = held_out.groupby("toxic")["predicted"].mean()
    assert flag_rates[0] < 0.02 and flag_rates[1] > 0.8

    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    labels.loc[
        [zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels["doc_id"]], "toxic"
    ] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert to_sorted_tuples(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == to_sorted_tuples(scores_df)


def test_scores_match_reference_implementation():
    terms = {"bad*": 0.3, "bad man": 0.9, "badge": 0.1, "man": 0.2, "rot*": 0.6}
    exceptions = ["not bad", "rotor"]
    texts = generate_random_texts(
        500, ["bad ", "badge ", "man ", "not ", "rotor ", "rot ", "car"]
    )

    def compute_reference_score(text):
        words, weights, excluded = text.split(), {}, set()
        for pos in range(len(words)):
            suffix = " ".join(words[pos:]) + " "
            for term in sorted(terms, key=len):
                if suffix.startswith(f"{term} ".removesuffix("* ")):
                    weights[pos] = terms[term]
            for phrase in exceptions:
                if suffix.startswith(f"{phrase} "):
                    excluded.update(range(pos, pos + len(phrase.split())))
        density = (
            100
            * sum(weights[pos] for pos in weights.keys() - excluded)
            / (len(words) + 50)
        )
        return 1 / (1 + math.exp(5 - 7 * math.sqrt(density)))

    scored = build_lexicon_model(terms, exceptions).score(pa.array(texts))
    assert scored.field("score").to_pylist() == pytest.approx(
        list(map(compute_reference_score, texts))
    )
