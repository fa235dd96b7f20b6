"""URL filter tests. All URLs are synthetic test data."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shelfmart.llm import queries
from shelfmart.llm.__main__ import main
from shelfmart.llm.url_filter import UrlRule, classify_urls, collect_terms
from tests.llm.corpus import generate_random_texts, to_sorted_tuples, read_stored_rows


def run_url_filter(spark, urls, *columns, **options):
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "path", "rule", "rejected"], F.lit("extra"))
    )
    rows = (
        classify_urls(pages_df, **options).orderBy("page_id").select(*columns).collect()
    )
    return dict(zip(urls, map(tuple, rows)))


def make_rules_df(spark, rules):
    rules_df = spark.createDataFrame(rules, "verdict string, host string, path string")
    return rules_df.withColumns(
        dict.fromkeys(["domain", "prefix", "length"], F.lit("extra"))
    )


def test_longest_matching_rule_takes_precedence_over_terms(spark):
    expected = {
        "https://casino.ORG/x": ("casino.org", "/x", "org/", "allow"),
        "http://a.Example.org/es/1?q#f": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?next=/es/": ("example.org", "", None, "allow"),
        "http://x.com:80/de/": ("x.com:80", "/de/", None, "allow"),
        "x://É.com/de/http://a.org/": (
            "É.com",
            "/de/http://a.org/",
            "com/de/",
            "block",
        ),
        "casino.com/fr/": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    columns = ("host", "path", "rule", "verdict")
    assert (
        run_url_filter(spark, list(expected), *columns, rules=queries.URL_RULES)
        == expected
    )


def test_rules_dataframe_and_list_give_same_results(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(4)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "B", "ab", "É"], k=rng.randint(1, 4)))
        return host, "/".join(["", *rng.choices(["", "x", "xy"], k=rng.randint(0, 3))])

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *generate_host_and_path())
        for _ in range(60)
    ]
    urls = [
        None,
        "",
        "xxx",
        *("http://" + "".join(generate_host_and_path()) for _ in range(600)),
    ]
    expected = run_url_filter(
        spark, urls, "host", "path", "rule", "verdict", rules=rules
    )
    rules_df = make_rules_df(spark, rules * 2)
    assert (
        run_url_filter(spark, urls, "host", "path", "rule", "verdict", rules=rules_df)
        == expected
    )
    assert len({rule for _, _, rule, _ in expected.values()}) > 20


def test_rules_dataframe_edge_cases(spark):
    rules_df = make_rules_df(
        spark, [("block", "a.net", None), ("block", None, "/"), (None, "org", "/")]
    )
    expected = {"http://b.a.net": ("a.net", "block"), "http://a.org/": (None, "allow")}
    assert (
        run_url_filter(spark, list(expected), "rule", "verdict", rules=rules_df)
        == expected
    )
    assert run_url_filter(spark, [""], "rule", rules=make_rules_df(spark, [])) == {
        "": (None,)
    }
    assert run_url_filter(spark, [], "rule", rules=rules_df) == {}
    with pytest.raises(ValueError):
        run_url_filter(
            spark, [], "rule", rules=make_rules_df(spark, [("maybe", "net", "/")])
        )


def test_blocks_on_strict_term_or_combined_soft_term_weight(spark):
    expected = {
        "http://a.net/XXX/xxx2": ("block", 2, 0, ["xxx"]),
        "http://a.net/?q=c%61sino": ("block", 1, 0, ["casino"]),
        "http://cheap-pills.net/": ("block", 0, 2, ["cheap", "pills"]),
        "http://freebets.net/": ("block", 0, 2, ["bets", "free"]),
        "http://a.net/free/cheap": ("allow", 0, 2, ["cheap", "free"]),
        "http://buy-free.net/cheap": ("block", 0, 3, ["buy", "cheap", "free"]),
        "http://a.net/buy-cheap-pills": ("block", 0, 3, ["buy", "cheap", "pills"]),
        "http://onlinecasino.net": ("block", 1, 0, ["casino"]),
        "http://bestcasinobonus.net": ("block", 1, 1, ["bonus", "casino"]),
        "http://buyviagraonline.net": ("block", 1, 1, ["buy", "viagra"]),
        "http://college.edu/adult-education/free-courses": (
            "allow",
            0,
            2,
            ["adult", "free"],
        ),
        "http://news.net/sport/girls-track-team-win": (
            "allow",
            0,
            3,
            ["girls", "track", "win"],
        ),
        "http://poker.net/poker/poker": ("allow", 0, 3, ["poker"]),
        "http://essex.net/specialist/winter/alphabets/carefreebets": (
            "allow",
            0,
            0,
            [],
        ),
        "http://a.net/" + "a" * 500_000 + "/warez": ("block", 1, 0, ["warez"]),
    }
    assert (
        run_url_filter(
            spark, list(expected), "verdict", "strict_hits", "soft_hits", "terms"
        )
        == expected
    )


def test_terms_dataframe_results_match_reference_implementation(spark):
    rows = [
        ("AB", True, None),
        ("ba", False, 0.6),
        ("cab", None, 0.5),
        ("cc", False, 0.3),
    ]
    rows += [
        ("cc", False, 0.1),
        ("abc", False, None),
        ("", True, 1.0),
        (None, True, 1.0),
    ]
    strict_terms, soft_terms = collect_terms(
        spark.createDataFrame(rows, ["term", "strict", "weight"])
    )
    assert (strict_terms, soft_terms) == (
        ["ab"],
        {"ba": 0.6, "cab": 0.5, "cc": 0.3, "abc": 0},
    )
    match_compound = re.compile(
        f"(?:{'|'.join([*strict_terms, *soft_terms])})*"
    ).fullmatch

    def find_terms(text):
        return {
            term
            for word in re.findall("[a-z]+", text)
            for pos in range(len(word))
            for term in ("ab", "ba", "cab", "cc")
            if word.startswith(term, pos)
            and match_compound(word[:pos])
            and match_compound(word[pos + len(term) :])
        }

    texts = generate_random_texts(
        2_000, [*strict_terms, *sorted(soft_terms), "x", "-"], longest=4
    )
    expected = {}
    for host, path in zip(texts, texts[1:]):
        matched_terms = find_terms(f"{host}/{path}")
        weight = sum(
            soft_terms[t] * (1 if t in find_terms(host) else 0.75)
            for t in matched_terms - {"ab"}
        )
        blocked = "ab" in matched_terms or (
            len(matched_terms) > 1 and round(weight, 9) >= 1
        )
        expected[f"http://{host}/{path}"] = (
            "block" if blocked else "allow",
            sorted(matched_terms),
        )
    options = {"strict_terms": strict_terms, "soft_terms": soft_terms}
    assert (
        run_url_filter(spark, list(expected), "verdict", "terms", **options) == expected
    )


def test_handles_tied_rules_duplicate_rows_and_empty_inputs(spark):
    tied_rules = [UrlRule("allow", "net"), UrlRule("block", "net")]
    pages_df = spark.createDataFrame(
        [(None, "http://xxx.net/")] * 2, "page_id long, url string"
    )
    assert (
        to_sorted_tuples(
            classify_urls(pages_df, tied_rules).select("page_id", "verdict")
        )
        == [(None, "block")] * 2
    )
    assert (
        classify_urls(pages_df, strict_terms=(), soft_terms={}).first().verdict
        == "allow"
    )
    assert classify_urls(pages_df.limit(0)).collect() == []
    with pytest.raises(ValueError):
        classify_urls(pages_df, [UrlRule("maybe", "net")])


def test_cli_classifies_every_stored_page(spark, small_dir, tmp_path):
    rows = read_stored_rows(small_dir, "pages", "page_id", "url")
    expected = [
        (page_id, *re.search("://([^/?#]*)([^?#]*)", url).groups())
        for page_id, url in rows
    ]
    main(["url_verdicts", "--input", small_dir, "--output", str(tmp_path / "verdicts")])
    verdicts_df = spark.read.parquet(str(tmp_path / "verdicts"))
    assert to_sorted_tuples(
        verdicts_df.select("page_id", "host", "path")
    ) == to_sorted_tuples(expected)
