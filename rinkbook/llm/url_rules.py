"""Allow or block URLs using listed rules first, falling back to association rules mined from labels.

FP-growth finds sets of URL tokens that frequently occur with one verdict. Itemsets with enough support
and confidence become rules, and the most confident matching rule is applied (Liu, Hsu and Ma, 1998).
"""

import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkbook.operators.skew import join_summary
from rinkbook.operators.tables import union_all
from rinkbook.staging import staged

ALLOW, BLOCK = "allow", "block"
# Number of candidate itemsets counted per pass, which bounds the size of the index sent to tasks.
CANDIDATES_PER_PASS = 200_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class ListedRule(NamedTuple):
    """A verdict for URLs on a host or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class MinedRule(NamedTuple):
    """A verdict for URLs that contain all ``tokens``. ``support`` is a fraction of the labelled URLs."""

    tokens: tuple[str, ...]
    verdict: str
    confidence: float
    support: float


class RuleIndex:
    """An inverted index of token sets, each keyed by its least common token across all the sets."""

    def __init__(self, rules: Sequence[Sequence[str]]):
        token_counts = Counter(token for tokens in rules for token in tokens)
        self._postings = defaultdict(list)
        for rule_id, tokens in enumerate(rules):
            self._postings[min(tokens, key=token_counts.get)].append(
                (rule_id, frozenset(tokens))
            )

    def matches(self, token_lists: pa.Array) -> Iterator[list[int]]:
        """For each token list, yield the indices of the rules whose tokens it fully contains."""
        for token_set in map(set, token_lists.to_pylist()):
            candidates = (
                entry for token in token_set for entry in self._postings.get(token, ())
            )
            yield [rule_id for rule_id, required in candidates if required <= token_set]


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if the URL has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def url_tokens(host: Column, path: Column) -> Column:
    """Extract a URL's distinct alphabetic tokens, such as ``host:shop`` and ``path:en``."""

    def extract_tokens(part: Column, prefix: str) -> Column:
        words = F.regexp_extract_all(F.lower(part), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(extract_tokens(host, "host"), extract_tokens(path, "path"))
    )


def _build_baskets(examples: DataFrame, min_count: float) -> DataFrame:
    """Return each example's ``verdict`` and its sorted ``tokens`` that are frequent for that verdict."""
    verdict = F.when(F.col("blocked"), BLOCK).otherwise(ALLOW).alias("verdict")
    tokens = examples.select("url", verdict, F.explode_outer("tokens").alias("token"))
    frequent = (
        tokens.groupBy("token", "verdict").count().filter(F.col("count") >= min_count)
    )
    sorted_tokens = F.sort_array(
        F.collect_list(F.when(F.col("count").isNotNull(), F.col("token")))
    )
    joined = join_summary(tokens, frequent, ["token", "verdict"], "left")
    return (
        joined.groupBy("url", "verdict").agg(sorted_tokens.alias("tokens")).drop("url")
    )


def _mine_fp_growth_itemsets(
    baskets: DataFrame, support: float, confidence: float, max_rule_tokens: int
) -> DataFrame:
    """Return the antecedents of the FP-growth association rules that predict a verdict."""
    items = baskets.select(F.array_append("tokens", F.col("verdict")).alias("items"))
    rules = (
        FPGrowth(minSupport=support, minConfidence=confidence)
        .fit(items)
        .associationRules
    )
    is_candidate = F.col("consequent")[0].isin(ALLOW, BLOCK) & (
        F.size("antecedent") <= max_rule_tokens
    )
    return rules.filter(is_candidate).select(F.sort_array("antecedent"))


def _enumerate_frequent_itemsets(
    baskets: DataFrame, min_count: float, max_rule_tokens: int
) -> DataFrame:
    """Enumerate each basket's short itemsets and keep those seen at least ``min_count`` times per verdict."""
    itemsets = (
        baskets.groupBy("verdict", "tokens")
        .count()
        .withColumn("taken", F.slice("tokens", 1, 0))
    )
    extended = F.array_append("taken", F.col("col")).alias("taken")
    suffix = F.slice("tokens", F.col("pos") + 2, F.size("tokens")).alias("tokens")
    levels = []
    for _ in range(max_rule_tokens):
        itemsets = itemsets.select("*", F.posexplode("tokens")).select(
            "verdict", "count", extended, suffix
        )
        levels.append(itemsets)
    counts = (
        union_all(*levels)
        .groupBy("taken", "verdict")
        .agg(F.sum("count").alias("count"))
    )
    return counts.filter(F.col("count") >= min_count).select("taken")


def _generate_candidates(
    baskets: DataFrame,
    support: float,
    confidence: float,
    max_rule_tokens: int,
    example_tokens: int,
) -> DataFrame:
    """Generate a superset of the itemsets that qualify as rules.

    FP-growth enumerates all subsets of a frequent basket regardless of the rule length limit, so long baskets
    are mined separately. A globally frequent itemset is frequent in at least one partition (Savasere,
    Omiecinski and Navathe, 1995), though it may not meet the confidence threshold there.
    """
    is_long = F.size("tokens") > example_tokens
    if not (num_long := baskets.filter(is_long).count()):
        return _mine_fp_growth_itemsets(
            baskets, support, confidence, max_rule_tokens
        ).distinct()
    itemsets = _mine_fp_growth_itemsets(
        baskets.filter(~is_long), support, 0.0, max_rule_tokens
    )
    return itemsets.union(
        _enumerate_frequent_itemsets(
            baskets.filter(is_long), support * num_long, max_rule_tokens
        )
    ).distinct()


def _score_candidates(
    candidates: Sequence[Sequence[str]], examples: DataFrame, total: int
) -> Iterator[MinedRule]:
    """Yield a rule per candidate and verdict, with confidence and support measured on the full URLs."""
    index = RuleIndex(candidates)

    @F.arrow_udf("array<int>")
    def find_all_matches(token_lists: pa.Array) -> pa.Array:
        return pa.array(index.matches(token_lists), pa.list_(pa.int32()))

    matched = examples.select(
        "blocked", F.explode(find_all_matches("tokens")).alias("number")
    )
    for rule_id, num_matches, num_blocked in (
        matched.groupBy("number").agg(F.count("*"), F.count_if("blocked")).collect()
    ):
        for verdict, hits in ((BLOCK, num_blocked), (ALLOW, num_matches - num_blocked)):
            yield MinedRule(
                tuple(candidates[rule_id]), verdict, hits / num_matches, hits / total
            )


def _drop_shadowed_rules(rules: Iterable[MinedRule]) -> list[MinedRule]:
    """Sort rules by precedence and drop those shadowed by an earlier, more general rule."""
    retained = {}
    for rule in sorted(
        rules,
        key=lambda rule: (-rule.confidence, -rule.support, len(rule.tokens), rule),
    ):
        subsets = (
            subset
            for size in range(len(rule.tokens))
            for subset in combinations(rule.tokens, size + 1)
        )
        if not any(subset in retained for subset in subsets):
            retained[rule.tokens] = rule
    return list(retained.values())


def mine_rules(
    labelled: DataFrame,
    url: str = "url",
    label_col: str = "blocked",
    min_support: float = 0.001,
    min_examples: int = 10,
    min_confidence: float = 0.8,
    max_rule_tokens: int = 3,
    example_tokens: int = 12,
) -> list[MinedRule]:
    """Mine association rules from URLs with a boolean label and return them in order of precedence.

    Rows with a null in either column are ignored, and duplicates count once. A rule must be supported by at
    least a ``min_support`` fraction of the examples, and by no fewer than ``min_examples``.

    No tokens are dropped: the result equals that of counting every itemset of up to ``max_rule_tokens``.
    ``example_tokens`` only sets the maximum number of frequent tokens in an example mined by FP-growth.
    """
    examples = (
        labelled.select(F.col(url).alias("url"), F.col(label_col).alias("blocked"))
        .dropna()
        .distinct()
    )
    tokens = url_tokens(url_host(F.col("url")), url_path(F.col("url")))
    with staged(examples.withColumn("tokens", tokens)) as examples:
        total, total_blocked = examples.agg(F.count("*"), F.count_if("blocked")).first()
        if total < max(min_examples, 1):
            return []
        # Subtract 0.5 so rounding cannot raise the minimum count that FP-growth derives from the support.
        min_count = max(min_support * total, min_examples - 0.5)
        support, rules = min_count / total, []
        with staged(_build_baskets(examples, min_count)) as baskets:
            itemsets = _generate_candidates(
                baskets, support, min_confidence, max_rule_tokens, example_tokens
            )
            candidates = (itemset for (itemset,) in itemsets.toLocalIterator())
            while batch := list(islice(candidates, CANDIDATES_PER_PASS)):
                frequent = (
                    rule
                    for rule in _score_candidates(batch, examples, total)
                    if rule.support >= support
                )
                confident = [
                    rule for rule in frequent if rule.confidence >= min_confidence
                ]
                rules = _drop_shadowed_rules(rules + confident)
        return rules


def _match_first_mined_rule(rules: Sequence[MinedRule], tokens: Column) -> Column:
    """Return the first mined rule that matches a URL's tokens."""
    index = RuleIndex([rule.tokens for rule in rules])
    rule_type = pa.struct(
        {"rule": pa.string(), "verdict": pa.string(), "confidence": pa.float64()}
    )
    rule_structs = pa.array(
        [(" ".join(rule.tokens), rule.verdict, rule.confidence) for rule in rules],
        rule_type,
    )

    @F.arrow_udf("struct<rule: string, verdict: string, confidence: double>")
    def find_first_match(token_lists: pa.Array) -> pa.Array:
        ranks = [min(matched, default=None) for matched in index.matches(token_lists)]
        return rule_structs.take(pa.array(ranks, pa.int32()))

    return find_first_match.asNondeterministic()(tokens)


def _match_longest_listed_rule(
    rules: Sequence[ListedRule], host: Column, path: Column
) -> Column:
    """Return the longest matching listed rule, breaking ties by list order."""
    choices = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *choices, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    listed: Sequence[ListedRule],
    mined: Sequence[MinedRule],
    default: str = ALLOW,
    keep: Sequence[str] = ("page_id",),
    url: str = "url",
) -> DataFrame:
    """Return each row's ``keep`` columns with ``host``, ``path``, the listed ``rule`` and the ``verdict``.

    Also adds ``mined_rule`` and ``confidence``, which are null if no mined rule matches. Unmatched URLs,
    including nulls, get the ``default`` verdict. Matching uses all of a URL's tokens and needs no shuffle.
    The ``listed`` rules compile to one expression, which suits a curated list of up to a few thousand.
    """
    host, path = F.col("host"), F.col("path")
    parsed = pages.select(
        F.struct(*keep).alias("kept"),
        url_host(F.col(url)).alias("host"),
        url_path(F.col(url)).alias("path"),
    )
    classified = parsed.withColumns(
        {
            "listed": _match_longest_listed_rule(listed, host, path),
            "mined": _match_first_mined_rule(mined, url_tokens(host, path)),
        }
    )
    return classified.select(
        "kept.*",
        "host",
        "path",
        "listed.rule",
        F.coalesce("listed.verdict", "mined.verdict", F.lit(default)).alias("verdict"),
        F.col("mined.rule").alias("mined_rule"),
        "mined.confidence",
    )
