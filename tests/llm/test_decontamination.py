from itertools import combinations, product

import pytest

from shelfmart.llm import decontamination, queries
from shelfmart.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    replace_words,
    read_stored_rows,
)
from tests.llm.test_spaced_seeds import find_best_segments

ITEM = generate_text("item", 40)
SHORT_ITEM = generate_text("short", 7)


def make_benchmark_df(spark, *items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def surround_with_text(passage):
    return f"{generate_text(1, 30)} {passage} {generate_text(2, 30)}"


@pytest.mark.parametrize("cramped", [False, True])
def test_finds_overlaps_despite_substitutions_and_formatting(
    spark, monkeypatch, cramped
):
    if cramped:
        monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
        monkeypatch.setattr(decontamination, "ITEM_WORDS_PER_GROUP", 5)
        monkeypatch.setattr(decontamination, "DOC_WORDS_PER_BLOCK", 50)
    words = ITEM.split()
    texts = [
        ITEM,
        surround_with_text(ITEM.upper().replace(" ", ",\n- ")),
        surround_with_text(replace_words(ITEM, range(3, 40, 4))),
        surround_with_text(" ".join(words[5:15])),
        surround_with_text(f"{SHORT_ITEM} {ITEM}"),
        surround_with_text(" ".join(words[5:14])),
        surround_with_text(" ".join(reversed(words))),
        surround_with_text(replace_words(ITEM, range(0, 40, 2))),
        "too short",
    ]
    items = make_benchmark_df(
        spark, (7, ITEM), (7, ITEM), (8, SHORT_ITEM), (9, "too short"), (10, None)
    )
    assert to_sorted_tuples(
        find_overlaps(make_documents_df(spark, list(enumerate(texts))), items)
    ) == [
        (0, 7, 0, 0, 40, 40),
        (1, 7, 30, 0, 40, 40),
        (2, 7, 30, 0, 39, 30),
        (3, 7, 30, 5, 10, 10),
        (4, 7, 37, 0, 40, 40),
        (4, 8, 30, 0, 7, 7),
        (8, 9, 0, 0, 2, 2),
    ]


def test_short_item_matches_are_reported_but_flagged_only_if_significant(spark):
    five_word_item = generate_text("five", 5)
    two_word_item = generate_text("two", 2)
    texts = [
        five_word_item,
        surround_with_text(five_word_item),
        surround_with_text(replace_words(five_word_item, {4})),
        two_word_item,
    ]
    docs = make_documents_df(
        spark, list(enumerate([*texts, surround_with_text(two_word_item)]))
    )
    assert to_sorted_tuples(
        contamination_report(
            docs, make_benchmark_df(spark, (1, five_word_item), (2, two_word_item))
        )
    ) == [
        (0, True, 1, 5),
        (1, True, 1, 5),
        (2, False, 0, 0),
        (3, True, 1, 2),
        (4, False, 1, 2),
    ]


def test_match_below_threshold_does_not_hide_nearby_overlap(spark):
    texts = [
        replace_words(ITEM, {*range(prefix_length, 28), 32, 35})
        for prefix_length in (0, 9, 10)
    ]
    overlaps = find_overlaps(
        make_documents_df(spark, list(enumerate(texts))),
        make_benchmark_df(spark, (7, ITEM)),
    )
    assert to_sorted_tuples(overlaps) == [
        (0, 7, 28, 28, 12, 10),
        (1, 7, 28, 28, 12, 10),
        (2, 7, 0, 0, 10, 10),
        (2, 7, 28, 28, 12, 10),
    ]


def test_finds_overlaps_in_text_without_spaces(spark):
    # A synthetic sequence of distinct CJK ideographs.
    item = "".join(map(chr, range(0x4E00, 0x4E14)))
    texts = [f"これは{item[:9]}の{item[10:]}です", f"これは{item[:9]}です"]
    overlaps = find_overlaps(
        make_documents_df(spark, list(enumerate(texts))),
        make_benchmark_df(spark, (7, item)),
    )
    assert to_sorted_tuples(overlaps) == [(0, 7, 3, 0, 20, 19)]


def test_common_phrase_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "DOC_WORDS_PER_BLOCK", 5000)
    questions = [
        (n, f"which of the following is the {generate_text(f'q{n}', 20)}")
        for n in range(400)
    ]
    rows = [
        (n, f"{generate_text(n, 44)} which of the following is the") for n in range(399)
    ]
    docs = make_documents_df(spark, rows + [(399, questions[5][1])] * 200)
    items = make_benchmark_df(spark, *questions)

    blocks = decontamination._build_candidate_blocks(docs, items, decontamination.MASKS)
    sizes = [
        row["count"] - len(questions)
        for row in blocks.groupBy("block").count().collect()
    ]
    assert len(sizes) == 4 and sum(sizes) == 400 and max(sizes) < 150
    assert to_sorted_tuples(
        contamination_report(docs, items).where("contaminated").distinct()
    ) == [(399, True, 1, 26)]


def test_masks_tolerate_any_two_substitutions_in_twelve_words():
    for replaced in combinations(range(12), 2):
        assert any(
            all(bit == "0" or start + i not in replaced for i, bit in enumerate(mask))
            for mask in decontamination.MASKS
            for start in range(13 - len(mask))
        )


@pytest.mark.parametrize("min_equal, share", [(10, 0.8), (7, 0.6)])
def test_finds_all_overlaps_accepted_by_rule(spark, min_equal, share):
    # Synthetic benchmark items, and copies of them with word substitutions.
    items = {
        n: " ".join(f"item{n}word{i}" for i in range(n))
        for n in (*range(6, 12), 14, 59)
    }
    match_patterns = [
        matches for n in range(6, 12) for matches in product((True, False), repeat=n)
    ]
    match_patterns += [
        [i not in replaced for i in range(14)]
        for replaced in combinations(range(14), 4)
    ]
    match_patterns += [[i % 3 != offset for i in range(59)] for offset in range(3)]
    texts = [
        replace_words(
            items[len(matches)],
            {i for i, is_match in enumerate(matches) if not is_match},
        )
        for matches in match_patterns
    ]
    expected = [
        (doc_id, len(matches), start, start, length, n_equal)
        for doc_id, matches in enumerate(match_patterns)
        for start, length in find_best_segments(matches, 0, len(matches))
        if (n_equal := sum(matches[start : start + length]))
        >= min(min_equal, share * len(matches))
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    rule = decontamination.OverlapRule(min_equal, share)
    assert to_sorted_tuples(
        find_overlaps(docs, make_benchmark_df(spark, *items.items()), rule)
    ) == to_sorted_tuples(expected)


def test_handles_edge_case_rows_and_empty_tables(spark, odd_docs, no_docs):
    items = make_benchmark_df(
        spark,
        (None, generate_text(7, 20)),
        (1, generate_text(6, 20)),
        (2, generate_text(9, 20)),
        (3, ""),
    )
    clean_docs = drop_contaminated(odd_docs, items)
    assert clean_docs.dtypes == odd_docs.dtypes
    contaminated_texts = {
        generate_text(7, 45),
        generate_text(6, 40),
        generate_text(9, 60_000),
    }
    assert to_sorted_tuples(clean_docs.select("doc_id", "text")) == to_sorted_tuples(
        r for r in EDGE_CASE_ROWS if r[1] not in contaminated_texts
    )

    report = contamination_report(odd_docs, items).select("doc_id", "contaminated")
    assert to_sorted_tuples(report) == to_sorted_tuples(
        (i, text in contaminated_texts) for i, text in EDGE_CASE_ROWS
    )
    assert find_overlaps(odd_docs, make_benchmark_df(spark)).collect() == []
    assert contamination_report(no_docs, items).collect() == []


def test_flags_only_stored_documents_with_benchmark_overlap(spark, medium_dir):
    def tokenize(text):
        return "".join(c if c.isalnum() else " " for c in text.lower()).split()

    def extract_ngrams(words):
        return {tuple(words[start : start + 10]) for start in range(len(words) - 9)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(tokenize(text))
            for (text,) in read_stored_rows(medium_dir, "benchmark", "text")
        )
    )
    rows = read_stored_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, bool(extract_ngrams(tokenize(text)) & benchmark_ngrams))
        for doc_id, text in rows
    ]
    report = queries.benchmark_contamination(spark, medium_dir)
    assert any(is_contaminated for _, is_contaminated in expected)
    assert to_sorted_tuples(
        report.select("doc_id", "contaminated")
    ) == to_sorted_tuples(expected)
