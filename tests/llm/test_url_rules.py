"""Test listed URL rules against hand-written cases and mined rules against brute-force itemset counts."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from rinkbook.llm import queries, url_rules
from rinkbook.llm.url_rules import MinedRule, classify_urls, mine_rules
from tests.llm.support import make_corpus, prose
from tests.support import assert_same_rows, collect_rows, stored_rows

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"


def labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs blocked for a "prize" host with a "win" path, or any "spam" path, with 3% label noise."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        host = rng.choice(["prize", "news", "shop"])
        path = rng.choice(["win", "read", "buy", "spam"])
        is_blocked = (host, path) == ("prize", "win") or path == "spam"
        rows.append(
            (f"https://{host}.test/{path}/{i}", is_blocked != (rng.random() < 0.03))
        )
    return rows


def tokenize_url(url: str) -> list[str]:
    host, path = re.search(r"://([^/]*)(.*)", url).groups()
    components = {"host": host, "path": path}
    return sorted(
        {
            f"{component}:{word}"
            for component, value in components.items()
            for word in re.findall("[a-z]+", value)
        }
    )


def test_listed_rules_and_edge_case_urls(spark):
    expected = {
        "HTTP://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://example.net?a=b://c/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://É.example.com/de/a\nb": (
            "É.example.com",
            "/de/a\nb",
            "example.com/de/",
            "block",
        ),
        "http://spam.org/fr/": ("spam.org", "/fr/", "org/fr/", "allow"),
        "http://spam.org/fr": ("spam.org", "/fr", None, "block"),
        "http://" + "a." * 50_000 + "spam": ("a." * 50_000 + "spam", "", None, "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_corpus(spark, [(None, url) for url in expected] * 2, PAGES)
    verdicts_df = classify_urls(
        pages_df, queries.LISTED_RULES, [MinedRule(("host:spam",), "block", 0.9, 0.1)]
    )
    assert_same_rows(
        verdicts_df.select("host", "path", "rule", "verdict"),
        list(expected.values()) * 2,
    )


def test_mined_verdicts_match_highest_confidence_brute_force_rule(spark):
    training = labelled_urls(0, 1500)
    held_out = labelled_urls(1, 500)
    edge_case_rows = [(None, True), ("https://news.test/", None), *[training[0]] * 700]
    rules = mine_rules(
        make_corpus(spark, training + edge_case_rows, LABELLED), min_support=0.02
    )

    itemset_counts, rule_counts = Counter(), Counter()
    for url, blocked in training:
        for itemset in (
            subset
            for size in (1, 2, 3)
            for subset in combinations(tokenize_url(url), size)
        ):
            itemset_counts[itemset] += 1
            rule_counts[itemset, "block" if blocked else "allow"] += 1
    confidence = {
        rule: count / itemset_counts[rule[0]]
        for rule, count in rule_counts.items()
        if count >= 30
    }
    assert all(rule.confidence == pytest.approx(confidence[rule[:2]]) for rule in rules)
    assert all(
        rule.support == pytest.approx(rule_counts[rule[:2]] / 1500) for rule in rules
    )
    assert not any("host:test" in rule.tokens for rule in rules)

    pages_df = make_corpus(spark, enumerate(url for url, _ in held_out), PAGES)
    verdicts = classify_urls(pages_df, [], rules).orderBy("page_id").collect()
    for (url, _), row in zip(held_out, verdicts):
        matching_rules = [
            rule for rule in confidence if set(rule[0]) <= set(tokenize_url(url))
        ]
        best_rule = max(matching_rules, key=confidence.get)
        assert (row.verdict, row.confidence) == (
            best_rule[1],
            pytest.approx(confidence[best_rule]),
        )
    assert (
        sum(
            (row.verdict == "block") == blocked
            for row, (_, blocked) in zip(verdicts, held_out)
        )
        > 470
    )


@pytest.mark.parametrize("short_share", [0.0, 0.6])
def test_mining_finds_pair_rules_among_many_tokens(spark, monkeypatch, short_share):
    monkeypatch.setattr(url_rules, "CANDIDATES_PER_PASS", 1000)
    rng = random.Random(2)
    words = [f"w{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
    rows = []
    for i in range(600):
        # Synthetic URLs where neither of the first two path segments predicts the label on its own.
        first = rng.choice(["red", "blue"])
        second = rng.choice(["cat", "dog"])
        filler = rng.sample(words, 3 if rng.random() < short_share else 18)
        is_blocked = (first == "red") == (second == "cat")
        url = "/".join(["http://a.test", first, second, *filler, str(i)])
        rows.append((url, is_blocked != (i % 50 == 0)))

    itemset_counts, rule_counts = Counter(), Counter()
    for url, blocked in rows:
        itemsets = [
            itemset
            for size in (1, 2, 3)
            for itemset in combinations(tokenize_url(url), size)
        ]
        itemset_counts.update(itemsets)
        rule_counts.update(
            (itemset, "block" if blocked else "allow") for itemset in itemsets
        )
    strong_rules = {
        itemset: (verdict, count / itemset_counts[itemset], count / 600)
        for (itemset, verdict), count in rule_counts.items()
        if count >= 30 and count / itemset_counts[itemset] >= 0.8
    }
    expected = {
        (itemset, *rule)
        for itemset, rule in strong_rules.items()
        if not any(
            set(other) < set(itemset) and strong_rules[other][1] >= rule[1]
            for other in strong_rules
        )
    }
    assert {("path:cat", "path:red"), ("path:blue", "path:cat")} < {
        itemset for itemset, *_ in expected
    }
    assert (
        set(mine_rules(make_corpus(spark, rows, LABELLED), min_examples=30)) == expected
    )


def test_long_common_path_does_not_cause_combinatorial_explosion(spark):
    path = prose(0, 60).replace(" ", "/")
    rows = [
        (f"http://site.test/{path}/{'spam' * (i % 2)}/{i}", i % 2 > 0)
        for i in range(60)
    ]
    rules = mine_rules(make_corpus(spark, rows, LABELLED), example_tokens=6)
    assert rules == [(("path:spam",), "block", 1.0, 0.5)]


def test_empty_pages_and_empty_rules(spark):
    assert mine_rules(make_corpus(spark, [], LABELLED)) == []
    assert collect_rows(classify_urls(make_corpus(spark, [], PAGES), [], [])) == []
    page_df = make_corpus(spark, [(1, "a://b")], PAGES)
    assert classify_urls(page_df, [], [], default="block").first().verdict == "block"


def test_every_sample_page_is_classified(spark, sample_tables):
    verdicts = queries.url_verdicts(spark, sample_tables).collect()
    pages = stored_rows(sample_tables, "pages")
    assert sorted(row.page_id for row in verdicts) == sorted(
        page["page_id"] for page in pages
    )
    assert {row.verdict for row in verdicts if row.rule == "net/"} == {"block"}
