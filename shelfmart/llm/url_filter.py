"""Classify pages by URL using explicit rules, falling back to weighted term matching."""

import re
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.frames import (
    batch_udf,
    clean_text,
    expand_struct,
    limit_arrow_batch_size,
)
from shelfmart.sources.scratch import materialize

# Terms for which a single match flags an adult, gambling, pharma spam or piracy site.
STRICT_TERMS = (
    *("porn", "porno", "xxx", "hentai", "camgirl", "camgirls", "sexcam", "livesex"),
    *("casino", "casinos", "sportsbook"),
    *("viagra", "cialis", "levitra"),
    *("warez", "keygen"),
)

# Weighted terms that are common on such sites and on spam and tracking hosts, but also have
# legitimate uses.
SOFT_TERMS = {
    **{
        "adult": 0.6,
        "sex": 0.6,
        "sexy": 0.6,
        "nude": 0.6,
        "escort": 0.6,
        "erotic": 0.6,
    },
    **{"webcam": 0.4, "dating": 0.4, "girls": 0.4, "hot": 0.4},
    **{
        "bet": 0.6,
        "bets": 0.6,
        "betting": 0.6,
        "poker": 0.6,
        "slots": 0.6,
        "jackpot": 0.6,
    },
    **{"pills": 0.6, "pharmacy": 0.5, "payday": 0.6, "loans": 0.4, "replica": 0.6},
    **{"torrent": 0.6, "crack": 0.6, "spam": 0.7, "backlinks": 0.7, "farm": 0.3},
    **{"ads": 0.6, "popup": 0.6, "track": 0.4, "click": 0.4},
    **{"free": 0.4, "cheap": 0.4, "buy": 0.4, "win": 0.4, "bonus": 0.4},
}

# Common parts of compound site names. They have zero weight, but a term next to one still matches.
ORDINARY_WORDS = """
    all app best big blog club daily deals direct easy expert fast find games get global gold
    guide home hub info list live lucky market max mega mobile movies my net new news now official
    online pics play plus pro real review reviews royal shop site sites star store super the today
    top tube video videos vip web world your zone
""".split()

# Legitimate paths often contain a soft term by chance, whereas a host name is deliberate.
WEIGHT_OUTSIDE_HOST = 0.75
# Capped because the terms are sent to every task.
MAX_TERMS = 1_000_000

_HITS_SCHEMA = "strict_hits long, soft_hits long, soft_weight double, terms array<string>, rejected boolean"
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a ``path`` prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    strict_terms: Collection[str] = STRICT_TERMS,
    soft_terms: Mapping[str, float] = SOFT_TERMS,
    min_soft_terms: int = 2,
    min_soft_weight: float = 1.0,
    ordinary_words: Collection[str] = ORDINARY_WORDS,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the applied ``rule`` and ``verdict`` for each row.

    The longest matching rule applies, with ``block`` taking precedence on ties. If no rule
    matches, the URL is blocked when it contains any strict term, or at least ``min_soft_terms``
    distinct soft terms with a total weight of at least ``min_soft_weight``. ``strict_hits``,
    ``soft_hits``, ``soft_weight`` and ``terms`` report term matches even when a rule applies.

    Pass a small set of ``rules`` as a list to avoid a shuffle. A blocklist of any size can be
    passed as a DataFrame of ``verdict``, ``host`` and ``path``, which is joined. In that case a
    null path matches every URL on the host, and rows with a null host or verdict are dropped.

    Terms are matched against the full URL, percent-decoded and lowercased. A match counts only if
    any adjacent letters belong to another term or an ordinary word: ``freebets`` has two matches,
    ``onlinecasino`` one and ``essex`` none. Soft terms are down-weighted outside the host, and
    those with weight 0 act as ordinary words. Use ``collect_terms`` to load terms from a table.

    A URL that is null or lacks ``://`` has an empty host and path. Null and duplicate ids are
    passed through, and empty input gives an empty result.
    """
    weights = dict.fromkeys(ordinary_words, 0.0) | dict(soft_terms)
    matcher = _TermMatcher(strict_terms, weights, min_soft_terms, min_soft_weight)
    limit_arrow_batch_size(pages.sparkSession)
    url = clean_text("url")
    url_parts = (
        _lower_ascii(F.regexp_extract(url, "://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    scored = pages.select(
        "page_id",
        *url_parts,
        expand_struct(batch_udf(matcher.judge, _HITS_SCHEMA)(url)),
    )
    if isinstance(rules, DataFrame):
        scored = scored.join(
            _match_rules_by_join(pages.select(*url_parts), rules),
            ["host", "path"],
            "left",
        )
    else:
        scored = scored.withColumn("rule", _match_longest_rule(rules))
    rule = F.col("rule")
    term_verdict = F.when(F.col("rejected"), "block").otherwise("allow")
    return scored.select(
        *("page_id", "host", "path"),
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], term_verdict).alias("verdict"),
        *("strict_hits", "soft_hits", "soft_weight", "terms"),
    )


def collect_terms(terms_df: DataFrame) -> tuple[list[str], dict[str, float]]:
    """Collect the strict and soft terms from a DataFrame of ``term``, ``strict`` and ``weight``.

    Null and empty terms are dropped, and a null weight defaults to 0. A duplicate term is strict
    if any of its rows is, and otherwise takes its maximum weight.
    """
    grouped = terms_df.where("term != ''").groupBy(F.lower("term"))
    rows = grouped.agg(F.max("strict"), F.max("weight")).take(MAX_TERMS + 1)
    if len(rows) > MAX_TERMS:
        raise ValueError(f"a vocabulary may have at most {MAX_TERMS} terms")
    soft_terms = {
        term: float(weight or 0) for term, strict, weight in rows if not strict
    }
    return [term for term, strict, _ in rows if strict], soft_terms


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    _validate_verdicts({rule.verdict for rule in rules})
    rules = [rule._replace(host=rule.host.encode().lower().decode()) for rule in rules]
    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = [
        F.when(
            dotted_host.endswith(f".{host}") & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != "block",
                rule,
            ),
        )
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _match_rules_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` for each distinct matched ``host`` and ``path``.

    Each URL is expanded to its domain suffixes, then to one path prefix per prefix length in that
    domain's rules. Joining on domain and prefix avoids join fan-out on hosts with many rules.
    """
    rules = materialize(
        rules.select(
            "verdict",
            _lower_ascii(F.col("host")).alias("domain"),
            F.coalesce("path", F.lit("")).alias("prefix"),
        )
        .dropna()
        .distinct()
    )
    _validate_verdicts(
        {row.verdict for row in rules.select("verdict").distinct().take(3)}
    )
    depths = (
        rules.select(F.regexp_count("domain", F.lit(r"\.")) + 1).distinct().collect()
    )
    domains = F.array(*(F.substring_index("host", ".", -depth) for (depth,) in depths))
    prefix_lengths = materialize(
        rules.select("domain", F.length("prefix").alias("length")).distinct()
    )
    name = F.concat("domain", "prefix")
    precedence = F.struct(
        -F.length(name), F.col("verdict") != "block", "domain", "prefix"
    )
    return materialize(
        urls.distinct()
        .withColumn(
            "domain", F.explode(F.array_distinct(domains.cast("array<string>")))
        )
        .join(prefix_lengths, "domain")
        .withColumn("prefix", F.left("path", "length"))
        .join(rules, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(
            F.min_by(F.struct(name.alias("name"), "verdict"), precedence).alias("rule")
        )
    )


def _validate_verdicts(verdicts: set[str]) -> None:
    if unknown := verdicts - {"allow", "block"}:
        raise ValueError(f"a rule must allow or block, not {unknown.pop()}")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPER, _ASCII_UPPER.lower())


class _TermMatcher:
    def __init__(
        self,
        strict: Collection[str],
        soft: Mapping[str, float],
        min_terms: int,
        min_weight: float,
    ):
        self._strict = {term.lower() for term in strict}
        self._soft = {term.lower(): weight for term, weight in soft.items()}
        self._min_terms = min_terms
        self._min_weight = min_weight
        self._automaton = ahocorasick.Automaton()
        for term in {*self._strict, *self._soft}:
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def judge(self, urls: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {
                "strict_hits": pa.int64(),
                "soft_hits": pa.int64(),
                "soft_weight": pa.float64(),
                "terms": pa.list_(pa.string()),
                "rejected": pa.bool_(),
            }
        )
        return pa.array([self._judge(url) for url in urls.to_pylist()], result_type)

    def _judge(self, url: str) -> tuple[int, int, float, list[str], bool]:
        host = re.match("(?:.*?://)?[^/?#]*", url, re.DOTALL)[0]
        host_end = len(unquote(host).lower())
        hits = self._bounded_hits(unquote(url).lower())
        soft_factors = {
            term: WEIGHT_OUTSIDE_HOST for _, term in hits if term not in self._strict
        }
        soft_factors |= {
            term: 1.0 for end, term in hits if term in soft_factors and end <= host_end
        }
        soft_hits = sum(term in soft_factors for _, term in hits)
        strict_hits = len(hits) - soft_hits
        weight = round(
            float(
                sum(self._soft[term] * factor for term, factor in soft_factors.items())
            ),
            9,
        )
        rejected = strict_hits > 0 or (
            len(soft_factors) >= self._min_terms and weight >= self._min_weight
        )
        return (
            strict_hits,
            soft_hits,
            weight,
            sorted({term for _, term in hits}),
            rejected,
        )

    def _bounded_hits(self, url: str) -> list[tuple[int, str]]:
        """Return ``(end, term)`` for each match on word boundaries, excluding ordinary words."""
        matches = self._automaton.iter(url) if len(self._automaton) else ()
        hits = [(last + 1 - len(term), last + 1, term) for last, term in matches]
        # Propagate word boundaries from each end of a compound word through its adjacent terms.
        left_boundaries, right_boundaries = set(), set()
        for start, end, _ in hits:
            if start in left_boundaries or not url[start - 1 : start].isalpha():
                left_boundaries.update((start, end))
        for start, end, _ in reversed(hits):
            if end in right_boundaries or not url[end : end + 1].isalpha():
                right_boundaries.update((start, end))
        return [
            (end, term)
            for start, end, term in hits
            if start in left_boundaries and end in right_boundaries
            if term in self._strict or self._soft[term]
        ]
