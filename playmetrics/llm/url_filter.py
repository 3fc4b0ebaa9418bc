"""Classify pages by URL, applying explicit host rules first and then a weighted term blocklist.

A single Aho-Corasick pass over each URL matches all terms, regardless of their number. No shuffle is required.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from playmetrics.llm.columns import sanitize_text, unwrap_rows, wrap_rows
from playmetrics.llm.urls import url_host, url_path
from playmetrics.session import shipped

# Limit on the combined length of rules and terms, since they are broadcast to every executor.
MAX_LIST_CHARACTERS = 2**25
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_MATCHES_TYPE = pa.struct(
    {
        "rule": pa.string(),
        "action": pa.string(),
        "strict_terms": pa.list_(pa.string()),
        "soft_terms": pa.list_(pa.string()),
        "soft_weight": pa.float64(),
    }
)


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a host and its subdomains, limited to paths starting with ``path``."""

    action: str
    host: str
    path: str = ""


class Term(NamedTuple):
    """A blocklist word or phrase. Matches only at word boundaries unless ``inside_words`` is set."""

    text: str
    weight: float = 1.0
    strict: bool = False
    inside_words: bool = False


# A starter blocklist for pornography, gambling, rogue pharmacies, piracy and spam. Soft terms have weight 3 if
# they are rarely benign, 2 if they are often benign, and 1 if they are only a signal alongside other terms.
DEFAULT_TERMS = (
    *(
        Term(text, strict=True, inside_words=True)
        for text in ("hentai", "onlinecasino", "paydayloan")
    ),
    *(
        Term(text, strict=True)
        for text in (
            "camgirls",
            "keygen",
            "payday loans",
            "porn",
            "porno",
            "warez",
            "xxx",
        )
    ),
    *(
        Term(text, 3)
        for text in ("bets", "betting", "casino", "jackpot", "roulette", "sportsbook")
    ),
    *(
        Term(text, 3)
        for text in (
            "erotic",
            "escorts",
            "nude",
            "nudes",
            "pills",
            "spam",
            "steroids",
            "viagra",
        )
    ),
    *(
        Term(text, 2)
        for text in (
            "adult",
            "bet",
            "crack",
            "dating",
            "loans",
            "poker",
            "replica",
            "sex",
            "slots",
        )
    ),
    *(
        Term(text, 1)
        for text in (
            "bonus",
            "buy",
            "cash",
            "cheap",
            "discount",
            "download",
            "free",
            "hot",
            "win",
        )
    ),
)


def _normalize_text(text: str) -> str:
    """Case-fold the text, collapse each run of non-letters to a single space, and trim it."""
    return _NOT_LETTERS.sub(" ", text.casefold()).strip()


def _build_automaton(terms: Iterable[Term]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in terms:
        normalized = _normalize_text(term.text)
        if not normalized or not automaton.add_word(
            normalized, tuple(term._replace(text=normalized))
        ):
            raise ValueError(f"the term {term.text!r} has no letter or is listed twice")
    automaton.make_automaton()
    return automaton


def _find_terms(automaton: ahocorasick.Automaton, url: str) -> dict:
    text = f" {_normalize_text(unquote(url))} "
    strict_terms = set()
    soft_weights = {}
    for end_index, (term, weight, strict, inside_words) in (
        automaton.iter(text) if len(automaton) else ()
    ):
        if inside_words or text[end_index - len(term)] == text[end_index + 1] == " ":
            if strict:
                strict_terms.add(term)
            else:
                soft_weights[term] = weight
    return {
        "strict_terms": sorted(strict_terms),
        "soft_terms": sorted(soft_weights),
        "soft_weight": sum(soft_weights.values()),
    }


def _rules_by_host(rules: Iterable[Rule]) -> dict[str, list[tuple[str, str]]]:
    host_rules = defaultdict(list)
    for action, host, path in rules:
        if action not in ("allow", "block") or not host:
            raise ValueError(
                f"a rule must allow or block a host, not {action!r} {host!r}"
            )
        host_rules[host.lower()].append((path, action))
    return dict(host_rules)


def _find_rule(
    host_rules: dict[str, list[tuple[str, str]]], max_labels: int, host: str, path: str
) -> dict:
    labels = host.rsplit(".", max_labels)
    domains = (".".join(labels[i:]) for i in range(len(labels)))
    matches = [
        {"rule": domain + prefix, "action": action}
        for domain in domains
        for prefix, action in host_rules.get(domain, ())
        if path.startswith(prefix)
    ]
    return max(
        matches,
        key=lambda match: (len(match["rule"]), match["action"] == "block"),
        default={},
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    terms: Sequence[Term] = DEFAULT_TERMS,
    min_soft_terms: int = 2,
    min_soft_weight: float = 4.0,
) -> DataFrame:
    """Classify ``pages`` by ``url``, adding its ``host`` and ``path``, the applied ``rule`` and a ``verdict``.

    The longest matching rule takes precedence. Ties prefer a block rule, then the longer host. If no rule matches,
    a URL is blocked when it contains a strict term, or at least ``min_soft_terms`` distinct soft terms with a total
    weight of at least ``min_soft_weight``; otherwise it is allowed. Terms are matched case-insensitively against
    the full percent-decoded URL, with digits and punctuation as word separators. Matches are always reported in
    ``strict_terms``, ``soft_terms`` and ``soft_weight``, even when a rule determines the verdict.

    Rows are classified independently. A null or empty URL is allowed, and a URL without ``://`` matches no rule.
    """
    total_chars = sum(len(rule.host) + len(rule.path) for rule in rules) + sum(
        len(term.text) for term in terms
    )
    if total_chars > MAX_LIST_CHARACTERS:
        raise ValueError(
            f"rules and terms may have {MAX_LIST_CHARACTERS} characters, not {total_chars}"
        )
    broadcast_lookups = pages.sparkSession.sparkContext.broadcast(
        (_rules_by_host(rules), _build_automaton(terms))
    )
    max_labels = max((rule.host.count(".") + 1 for rule in rules), default=0)

    def match_urls(urls: pa.Array, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        host_rules, automaton = broadcast_lookups.value
        results = [
            _find_rule(host_rules, max_labels, host, path) | _find_terms(automaton, url)
            for url, host, path in zip(
                urls.to_pylist(), hosts.to_pylist(), paths.to_pylist(), strict=True
            )
        ]
        return pa.array(results, _MATCHES_TYPE)

    url = sanitize_text("url")
    matches = F.col("found")
    with_matches = wrap_rows(
        pages, url=url, host=url_host(url), path=url_path(url)
    ).withColumn(
        "found",
        F.arrow_udf(shipped(match_urls), from_arrow_type(_MATCHES_TYPE))(
            "url", "host", "path"
        ),
    )
    meets_soft_thresholds = (F.size(matches.soft_terms) >= min_soft_terms) & (
        matches.soft_weight >= min_soft_weight
    )
    term_verdict = F.when(
        (F.size(matches.strict_terms) > 0) | meets_soft_thresholds, "block"
    ).otherwise("allow")
    return unwrap_rows(
        with_matches,
        host=F.col("host"),
        path=F.col("path"),
        rule=matches.rule,
        verdict=F.coalesce(matches.action, term_verdict),
        strict_terms=matches.strict_terms,
        soft_terms=matches.soft_terms,
        soft_weight=matches.soft_weight,
    )
