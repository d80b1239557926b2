"""Tests for URL filtering and rule mining. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from railgauge.llm.queries import SITE_LIST
from railgauge.llm.url_filter import MiningConfig, address_of, classify_urls, mine_rules
from railgauge.session import create_small_df
from tests.compare import evaluate, sort_rows, records
from tests.llm.corpus import with_clashing_columns


def run_url_filter(spark, urls, site_rules=SITE_LIST, labels=None, **options):
    pages = with_clashing_columns(
        create_small_df(spark, enumerate(urls), "page_id bigint, url string")
    )
    site_list = create_small_df(
        spark, site_rules, "host string, path string, verdict string"
    )
    labelled_urls = labels and create_small_df(
        spark, labels, "url string, verdict string"
    )
    return (
        classify_urls(pages, site_list, labelled_urls, MiningConfig(**options))
        .orderBy("page_id")
        .collect()
    )


def test_parses_host_and_path_after_first_scheme_separator(spark):
    expected = {
        "HTTP://WWW.Éx.COM/En/A?q=/x#y": ("www.Éx.com", "/En/A"),
        "http://a.org?to=http://b.org/c": ("a.org", ""),
        "x://u@a.org:80#/f": ("u@a.org:80", ""),
        "a/b:///p\nq": ("", "/p\nq"),
        "a.org/en/": ("", ""),
        None: ("", ""),
    }
    addresses = evaluate(spark, address_of, expected)
    assert [(address["host"], address["path"]) for address in addresses] == list(
        expected.values()
    )


def test_longest_matching_site_rule_takes_precedence(spark):
    expected = {
        "http://a.com/x": ("com/", "allow"),
        "http://example.com/en/1": ("example.com/en/", "block"),
        "http://m.b.example.com/en/": ("example.com/en/", "block"),
        "http://x.WWW.example.com/en/1": ("www.example.com/en/", "allow"),
        "http://notexample.com/en/1": ("com/", "allow"),
        "http://example.com/EN/1": ("com/", "allow"),
        "http://net/fr/": ("net/fr/", "block"),
        f"http://{'a.' * 5000}net/es/{'b/' * 5000}": ("net/es/", "block"),
        "http://a.net/es": (None, "allow"),
        "http://a.com": (None, "allow"),
        None: (None, "allow"),
    }
    rows = run_url_filter(spark, expected)
    assert [(row.rule, row.verdict) for row in rows] == list(expected.values())
    assert {(row.address, row.judgement, row.salt) for row in rows} == {("mine",) * 3}


def test_block_overrides_allow_for_same_host_and_path(spark):
    site_rules = [
        ("org", "/", "allow"),
        ("org", "/", "block"),
        ("org", "/", "block"),
        (None, "", "allow"),
    ]
    rows = run_url_filter(spark, ["http://a.org/", "http://a.org/"], site_rules)
    assert [row.verdict for row in rows] == ["block", "block"]


def test_learned_rule_blocks_only_urls_not_in_site_list(spark):
    host_verdicts = {
        "free-bets": "block",
        "free-maps": "allow",
        "bets-history": "allow",
    }
    labels = [
        (f"http://{host}.org/{n}", verdict)
        for host, verdict in host_verdicts.items()
        for n in range(9)
    ]
    urls = [
        "http://bets.free.io/",
        "http://free.io/",
        "http://bets.io/",
        "http://free-bets.com/",
    ]
    rows = run_url_filter(spark, urls, labels=[*labels, (None, None)])
    assert [row.verdict for row in rows] == ["block", "allow", "allow", "allow"]
    assert [row.learned_rule for row in rows] == [
        "host:bets host:free",
        None,
        None,
        None,
    ]


def test_long_shared_path_does_not_cause_rule_explosion(spark):
    shared_path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    urls = [f"http://a.net/es/{shared_path}/{n}" for n in range(50)]
    assert (
        run_url_filter(spark, [*urls, f"http://b.org/{shared_path}"])[-1].verdict
        == "block"
    )


def test_learns_multi_token_rule_despite_many_irrelevant_tokens(spark):
    shared_path = "/".join(a + b for a in "stuvw" for b in "stuvw")
    host_verdicts = {"free-bets": "block", "free": "allow", "bets": "allow"}
    labels = [
        (f"http://{host}.org/{shared_path}/{n}", verdict)
        for host, verdict in host_verdicts.items()
        for n in range(9)
    ]
    rows = run_url_filter(
        spark, ["http://bets.free.io/", f"http://free.org/{shared_path}"], labels=labels
    )
    assert [row.learned_rule for row in rows] == ["host:bets host:free", None]


@pytest.mark.parametrize("tree_tokens", [10, 3])
def test_learns_five_token_rule(spark, tree_tokens):
    path_verdicts = {
        "/".join(subset): "allow" for subset in combinations("abcde", 4)
    } | {"a/b/c/d/e": "block"}
    labels = [
        (f"http://1/{path}/{n}", label)
        for path, label in path_verdicts.items()
        for n in range(9)
    ]
    examples = create_small_df(spark, labels, "url string, verdict string")
    examples = examples.withColumn("address", address_of(F.col("url")))
    block_rules = mine_rules(examples, MiningConfig(tree_tokens=tree_tokens)).filter(
        "verdict = 'block'"
    )
    assert records(block_rules, "tokens", "support") == [
        ([f"path:{token}" for token in "abcde"], 9)
    ]


@pytest.mark.parametrize(
    ("path_lengths", "tree_tokens"), [((2,), 10), ((1, 2, 3, 4), 4)]
)
def test_rules_and_verdicts_match_brute_force(spark, path_lengths, tree_tokens):
    rng = random.Random(10)

    def make_url(index):
        host = f"{rng.choice('abc')}.{rng.choice('xy')}"
        path = "/".join(rng.sample("pqrs", path_lengths[index % len(path_lengths)]))
        return f"http://{host}/{path}/{index}"

    def tokenize(url):
        host, path = re.fullmatch("http://(.*?)(/.*)", url).groups()
        parts = {"host": host, "path": path}.items()
        return sorted(
            f"{kind}:{token}"
            for kind, part in parts
            for token in re.findall("[a-z]", part)
        )

    def make_noisy_label(url):
        is_spam = bool(re.search("//a.*/p|y/.*s/", url))
        is_mislabelled = rng.random() < 0.05
        return "block" if is_spam != is_mislabelled else "allow"

    labels = [(url, make_noisy_label(url)) for url in map(make_url, range(300))]
    support_counts = Counter(
        (itemset, key)
        for url, label in labels
        for size in range(1, len(tokenize(url)) + 1)
        for itemset in combinations(tokenize(url), size)
        for key in (label, None)
    )
    confidence_by_rule = {
        (itemset, label): support / support_counts[itemset, None]
        for (itemset, label), support in support_counts.items()
        if label and support >= 9 and support / support_counts[itemset, None] >= 0.8
    }
    expected_rules = [
        (list(itemset), label, confidence, support_counts[itemset, label])
        for (itemset, label), confidence in confidence_by_rule.items()
        if all(
            confidence_by_rule.get((subset, label), 0) < confidence
            for subset in combinations(itemset, len(itemset) - 1)
        )
    ]
    examples = create_small_df(spark, labels, "url string, verdict string")
    options = {"min_support": 0.03, "min_confidence": 0.8, "tree_tokens": tree_tokens}
    mined_rules = mine_rules(
        examples.withColumn("address", address_of(F.col("url"))),
        MiningConfig(**options),
    )
    assert (
        records(mined_rules.drop("anchor")) == sort_rows(expected_rules)
        and len(expected_rules) > 10
    )

    def get_expected_verdict(url):
        matching_rules = [
            rule for rule in expected_rules if set(rule[0]) <= set(tokenize(url))
        ]
        ranked_rules = sorted(
            matching_rules, key=lambda rule: (rule[2], rule[1] == "allow")
        )
        return ranked_rules[-1][1] if ranked_rules else "allow"

    urls = [make_url(index) for index in range(100)]
    assert [
        row.verdict for row in run_url_filter(spark, urls, [], labels, **options)
    ] == list(map(get_expected_verdict, urls))
