"""URL filtering with a site allowlist/blocklist, falling back to mined association rules.

All steps operate on distinct addresses, i.e. (`host`, `path`) pairs, and run in the JVM.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.llm.joins import lookup, get_shuffle_partitions
from railgauge.operators.lookups import salted_join
from railgauge.operators.rows import get_latest_per_key, union_all, unique_column_name
from railgauge.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Domain names have at most this many labels, so no site list entry can match a longer suffix.
_MAX_DOMAIN_LABELS = 127


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule may have any number of tokens. It must hold for at least a `min_support` fraction of the
    labelled addresses, at least `min_addresses` addresses, and at least a `min_confidence` fraction
    of the addresses containing its tokens. Every token of every address is considered.
    `tree_tokens` is the largest basket size passed to FP-growth and does not affect results.
    """

    min_support: float = 0.002
    min_addresses: int = 5
    min_confidence: float = 0.9
    tree_tokens: int = 10


def address_of(url: Column) -> Column:
    """Parse a URL into a struct of ASCII-lowercased `host` and `path`.

    Both fields are empty if the URL is null or has no `://`.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.struct(lowercase_host.alias("host"), path.alias("path"))


def classify_urls(
    pages: DataFrame,
    site_list: DataFrame,
    labels: DataFrame | None = None,
    mining: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `learned_rule` to rows with `page_id` and `url`.

    A `site_list` entry (`host`, `path`, `verdict`) matches its host and all subdomains by path
    prefix. The longest matching entry becomes the `rule` and sets the verdict; on a tie, blocking
    takes precedence. Entries containing a null are ignored.

    Unlisted URLs take the verdict of the best matching `learned_rule`, or are allowed if none
    matches. Null URLs are always allowed. Rules are mined from `labels` (`url`, `verdict`) or, by
    default, from the pages that match the site list, which generalises it to similar URLs.
    """
    address_col = unique_column_name(pages, "address")
    match_col = unique_column_name(pages, "judgement")
    parsed = pages.withColumn(address_col, address_of(F.col("url")))
    addresses = materialize(
        parsed.select(F.col(address_col).alias("address")).distinct(), "addresses"
    )
    listed = materialize(match_site_list(addresses, site_list), "listed-addresses")
    examples = (
        listed
        if labels is None
        else labels.withColumn("address", address_of(F.col("url")))
    )
    unlisted = addresses.join(listed, "address", "left_anti")
    rule_matches = match_rules(unlisted, mine_rules(examples, mining))
    classified = listed.unionByName(rule_matches, allowMissingColumns=True).select(
        F.col("address").alias(address_col),
        F.struct("rule", "verdict", "tokens").alias(match_col),
    )
    output_columns = {
        "host": F.col(address_col)["host"],
        "path": F.col(address_col)["path"],
        "rule": F.col(match_col)["rule"],
        "verdict": F.coalesce(F.col(match_col)["verdict"], F.lit(ALLOW)),
        "learned_rule": F.array_join(F.col(match_col)["tokens"], " "),
    }
    joined = salted_join(parsed, classified, address_col, "page_id", "left")
    return joined.withColumns(output_columns).drop(address_col, match_col)


def match_site_list(addresses: DataFrame, site_list: DataFrame) -> DataFrame:
    """Return the `rule` and `verdict` for each matching `address`. The list may be any size."""
    host = F.col("address.host")
    depths = F.sequence(
        F.lit(1), F.least(F.size(F.split(host, r"\.")), F.lit(_MAX_DOMAIN_LABELS))
    )
    domains = addresses.select("address", F.explode(depths).alias("depth")).select(
        "address", F.expr("substring_index(address.host, '.', -depth)").alias("domain")
    )
    entries = site_list.select(
        F.col("host").alias("domain"), "path", "verdict"
    ).dropna()
    matches = (
        salted_join(domains, entries, "domain", "address")
        .filter(F.col("address.path").startswith(F.col("path")))
        .select("address", F.concat("domain", "path").alias("rule"), "verdict")
        .withColumns({"length": F.length("rule"), "blocks": F.col("verdict") == BLOCK})
    )
    longest_matches = get_latest_per_key(
        matches, ["address"], ["length", "blocks", "rule"]
    )
    return longest_matches.drop("length", "blocks")


def mine_rules(examples: DataFrame, mining: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine rules (`tokens`, `verdict`, `confidence`, `support`, `anchor`) from labelled addresses.

    FP-growth finds frequent itemsets of tokens and verdicts. It enumerates every subset of the
    tokens that addresses share, so long addresses are mined separately. A frequent itemset must
    reach half the minimum support among either the short or the long addresses; these candidates
    are then counted over both. A rule is dropped if a rule with one token fewer is at least as
    confident. A rule's `anchor` is its rarest token.
    """
    labelled = examples.select("address", "verdict").filter(
        F.col("verdict").isin(ALLOW, BLOCK)
    )
    labelled = materialize(labelled.distinct(), "labelled-addresses")
    min_count = max(mining.min_support * labelled.count(), mining.min_addresses, 1)
    token_counts = materialize(
        _count_frequent_tokens(labelled, min_count), "url-tokens"
    )
    baskets = materialize(_build_baskets(labelled, token_counts), "url-baskets")
    verdict_counts = [
        F.count_if(F.col("verdict") == label).alias(label) for label in (ALLOW, BLOCK)
    ]
    basket_counts = materialize(
        baskets.groupBy("items").agg(*verdict_counts), "basket-tallies"
    )
    count_support = partial(_count_itemset_support, basket_counts, token_counts)

    is_short = F.size("items") <= mining.tree_tokens
    fp_itemsets = count_support(
        _mine_frequent_itemsets(baskets.filter(is_short), min_count / 2)
    )
    levelwise_itemsets = _grow_itemsets(
        basket_counts.filter(~is_short), count_support, min_count
    )
    confident_rules = (
        union_all([fp_itemsets, *levelwise_itemsets])
        .distinct()
        .unpivot(["tokens", "anchor", "covered"], [ALLOW, BLOCK], "verdict", "support")
        .selectExpr(
            "tokens", "verdict", "support / covered AS confidence", "support", "anchor"
        )
        .filter(
            (F.col("support") >= min_count)
            & (F.col("confidence") >= mining.min_confidence)
        )
    )
    return materialize(_drop_redundant_rules(confident_rules), "url-rules")


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the `tokens` and `verdict` of the best matching rule, if any, for each `address`.

    Rules are ranked by confidence, then allow over block, then support. Their anchors are the join
    key, so each address is compared only with rules that could match.
    """
    matches = (
        _join_matching_itemsets(
            addresses.withColumn("items", _tokenize_address()), rules, "address"
        )
        .select("address", "tokens", "verdict", "confidence", "support")
        .withColumn("allows", F.col("verdict") == ALLOW)
    )
    best = get_latest_per_key(
        matches, ["address"], ["confidence", "allows", "support", "tokens"]
    )
    return best.select("address", "tokens", "verdict")


def _tokenize_address() -> Column:
    """Extract an address's distinct alphabetic tokens, such as `host:casino` and `path:en`.

    Runs of letters over the maximum domain label length are split, which bounds a rule's size.
    """

    def tokenize_field(field: str) -> Column:
        runs = F.regexp_extract_all(
            F.lower(F.col("address")[field]), F.lit(r"\p{L}{1,63}"), 0
        )
        return F.transform(runs, lambda run: F.concat(F.lit(f"{field}:"), run))

    return F.array_union(tokenize_field("host"), tokenize_field("path"))


def _count_frequent_tokens(labelled: DataFrame, min_count: float) -> DataFrame:
    """Count `addresses` per `token`, keeping the tokens that reach `min_count`."""
    return (
        labelled.withColumn("token", F.explode(_tokenize_address()))
        .groupBy("token")
        .agg(F.count("*").alias("addresses"))
        .filter(F.col("addresses") >= min_count)
    )


def _build_baskets(labelled: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Return each address's `verdict` and its frequent tokens as a sorted `items` array."""
    tokens = labelled.select(
        F.xxhash64("address").alias("example"),
        "verdict",
        F.explode(_tokenize_address()).alias("token"),
    )
    return (
        lookup(tokens, token_counts, "token", "example")
        .groupBy("example", "verdict")
        .agg(F.sort_array(F.collect_set("token")).alias("items"))
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_count: float) -> DataFrame:
    """Run FP-growth to find `tokens` sets in at least `min_count` baskets with the same verdict."""
    fp_growth = FPGrowth(
        minSupport=min((math.ceil(min_count) - 0.5) / max(baskets.count(), 1), 1.0),
        numPartitions=get_shuffle_partitions(baskets),
    )
    verdicts = F.array(F.lit(ALLOW), F.lit(BLOCK))
    labelled = baskets.select(F.array_append("items", F.col("verdict")).alias("items"))
    return (
        fp_growth.fit(labelled)
        .freqItemsets.filter(F.arrays_overlap("items", verdicts))
        .select(F.sort_array(F.array_except("items", verdicts)).alias("tokens"))
        .filter(F.size("tokens") > 0)
    )


def _grow_itemsets(
    tallies: DataFrame,
    count_support: Callable[[DataFrame], DataFrame],
    min_count: float,
) -> Iterator[DataFrame]:
    """Mine itemsets level by level, adding one token each time, and yield their support counts.

    Candidates must reach half of `min_count` in these baskets. An itemset is not extended if it is
    infrequent, has only one verdict, or has a token that does not narrow its coverage. Any larger
    rule would be infrequent or redundant, so a long shared path generates nothing beyond pairs.
    """
    matches = tallies.withColumn("tokens", F.array())
    frontier = None
    while True:
        last_token = F.coalesce(F.try_element_at("tokens", F.lit(-1)), F.lit(""))
        candidates = (
            matches.withColumn("token", F.explode("items"))
            .filter(F.col("token") > last_token)
            .groupBy(F.concat("tokens", F.array("token")).alias("tokens"))
            .agg(F.greatest(F.sum(ALLOW), F.sum(BLOCK)).alias("support"))
        )
        candidates = materialize(
            candidates.filter(2 * F.col("support") >= min_count), "proposed-sets"
        )
        if candidates.isEmpty():
            return
        itemsets = count_support(candidates)
        yield itemsets
        extendable = itemsets.filter(
            (F.greatest(ALLOW, BLOCK) >= min_count) & (F.least(ALLOW, BLOCK) > 0)
        )
        if frontier is not None:
            parents = frontier.selectExpr("tokens AS parent", "covered")
            redundant = _explode_parent_itemsets(extendable).join(
                parents, ["parent", "covered"]
            )
            extendable = extendable.join(redundant, "tokens", "left_anti")
        frontier = materialize(
            extendable.select("tokens", "anchor", "covered"), "growing-sets"
        )
        matches = _join_matching_itemsets(tallies, frontier, "items")


def _count_itemset_support(
    tallies: DataFrame, token_counts: DataFrame, sets: DataFrame
) -> DataFrame:
    """Return each distinct itemset's `anchor`, address count per verdict and total `covered`."""
    anchored = (
        sets.withColumn("token", F.explode("tokens"))
        .join(token_counts, "token")
        .groupBy("tokens")
        .agg(F.min(F.struct("addresses", "token"))["token"].alias("anchor"))
    )
    counts = (
        _join_matching_itemsets(tallies, materialize(anchored, "token-sets"), "items")
        .groupBy("tokens", "anchor")
        .agg(*(F.sum(label).alias(label) for label in (ALLOW, BLOCK)))
    )
    return materialize(
        counts.withColumn("covered", F.col(ALLOW) + F.col(BLOCK)), "set-counts"
    )


def _join_matching_itemsets(
    df: DataFrame, sets: DataFrame, spread_by: str
) -> DataFrame:
    """Join rows on `anchor` to the materialized itemsets whose `tokens` are a subset of `items`."""
    exploded = df.withColumn("anchor", F.explode("items"))
    has_all_tokens = F.forall("tokens", lambda token: F.array_contains("items", token))
    return lookup(exploded, sets, "anchor", spread_by).filter(has_all_tokens)


def _explode_parent_itemsets(sets: DataFrame) -> DataFrame:
    """Explode each itemset into one row per `parent`: its `tokens` with one token removed."""
    parents = F.transform(
        "tokens", lambda token: F.array_except("tokens", F.array(token))
    )
    return sets.withColumn("parent", F.explode(parents))


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    parents = rules.selectExpr(
        "tokens AS parent", "verdict", "confidence AS parent_confidence"
    )
    redundant = (
        _explode_parent_itemsets(rules)
        .join(parents, ["parent", "verdict"])
        .filter("parent_confidence >= confidence")
    )
    return rules.join(redundant, ["tokens", "verdict"], "left_anti")
