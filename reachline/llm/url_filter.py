"""URL filtering with an allowlist/blocklist, falling back to association rules mined from labelled URLs by FP-growth.

Implemented entirely in Spark SQL and MLlib. Both rule types are matched through an inverted index: listed rules are
keyed by host, and mined rules by their rarest token.
"""

import math
from collections.abc import Iterable, Iterator

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession

from reachline.functions.sql import exprs, literal
from reachline.llm.frames import ascii_lower, validate_fraction, columns_except, store
from reachline.operators.joins import lookup_join, union_by_name
from reachline.session import repartition_full

ALLOW, BLOCK = "allow", "block"

_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "mined_rule", "confidence")
_SEPARATORS = literal(r"[^\p{L}\p{N}]+")


def create_listed_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build rules for ``classify_urls`` from a few ``(host, path, verdict)`` tuples. Load large lists from a file."""
    rows_sql = ", ".join(f"struct({', '.join(map(literal, rule))})" for rule in rules)
    return spark.sql(
        f"SELECT inline(cast(array({rows_sql}) AS array<struct<host string, path string, verdict string>>))"
    )


def mine_block_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.001,
    min_count: int = 10,
    min_confidence: float = 0.9,
    max_tokens: int = 10,
) -> DataFrame:
    """Mine token itemsets that predict ``blocked`` from a DataFrame with ``url`` and ``blocked`` columns.

    Returns ``tokens`` (rarest first), ``confidence`` and ``support``, excluding rules implied by a shorter rule.
    Rows with a null in either column are ignored, duplicate rows each count, and empty input produces no rules.

    Args:
        min_support: Minimum fraction of rows that contain a rule's tokens and are blocked.
        min_count: Minimum support as an absolute row count, for small tables.
        min_confidence: Minimum fraction of blocked rows among those that contain a rule's tokens.
        max_tokens: Maximum number of frequent tokens per URL for FP-growth, whose itemset count doubles with each
            token. URLs with more use a level-wise search instead. This does not affect the resulting rules.
    """
    validate_fraction("min_support", min_support)
    validate_fraction("min_confidence", min_confidence)
    valid_urls = _with_host_and_path(
        labelled_urls.filter("url IS NOT NULL AND blocked IS NOT NULL").select(
            "url", "blocked"
        )
    )
    examples = store(
        valid_urls.selectExpr(
            "monotonically_increasing_id() AS example",
            "boolean(blocked)",
            f"{_url_tokens_expr()} AS tokens",
        )
    )
    n_examples = max(examples.count(), 1)
    min_support_count = max(math.ceil(min_support * n_examples), min_count)

    occurrences = examples.selectExpr(
        "example", "blocked", "explode_outer(tokens) AS token"
    )
    token_counts = occurrences.groupBy("token").agg(
        *exprs("count(*) AS n_urls", "count_if(blocked) AS n_blocked")
    )
    frequent_tokens = store(
        token_counts.filter(f"token IS NOT NULL AND n_blocked >= {min_support_count}")
    )
    occurrences_with_counts = lookup_join(
        occurrences, frequent_tokens, on=["token"], how="left"
    )
    frequent_tokens_expr = (
        "sort_array(collect_list(if(n_urls > 0, token, NULL))) AS tokens"
    )
    baskets = occurrences_with_counts.groupBy("example", "blocked").agg(
        *exprs(frequent_tokens_expr)
    )
    baskets = store(
        baskets.selectExpr(
            "blocked", "tokens", f"size(tokens) > {max_tokens} AS is_long"
        )
    )

    # Keep long URLs as empty baskets so that support is computed over all rows.
    items_expr = f"if(is_long, array(), concat(tokens, if(blocked, array('{BLOCK}'), array()))) AS items"
    fp_growth = FPGrowth(
        minSupport=min((min_support_count - 0.5) / n_examples, 1.0),
        minConfidence=min_confidence,
    )
    block_rules = fp_growth.fit(baskets.selectExpr(items_expr)).associationRules.filter(
        f"consequent = array('{BLOCK}')"
    )
    rules = store(
        _sort_tokens_by_frequency(
            block_rules.selectExpr("antecedent AS tokens", "confidence", "support"),
            frequent_tokens,
        )
    )
    long_baskets = baskets.filter("is_long").select("tokens")
    if not long_baskets.isEmpty():
        # FP-growth undercounts any itemset that also occurs in a long URL.
        undercounted = (
            _match_mined_rules(long_baskets.distinct(), rules)
            .select("mined.tokens")
            .distinct()
        )
        long_url_rules = union_by_name(
            *_mine_long_url_rules(
                baskets, n_examples, min_support_count, min_confidence
            )
        )
        rules = store(
            union_by_name(
                rules.join(undercounted, "tokens", "anti"),
                _sort_tokens_by_frequency(long_url_rules, frequent_tokens),
            )
        )
    redundant_rules = _match_mined_rules(rules.select("tokens"), rules).filter(
        "size(mined.tokens) < size(tokens)"
    )
    return store(rules.join(redundant_rules.select("tokens"), "tokens", "anti"))


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame | None = None
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, listed ``rule``, ``verdict``, ``mined_rule``, ``confidence``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased. The path runs from
    there to ``?``, ``#`` or the end. Both are empty for a null URL or one without ``://``.

    A listed rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest match takes
    precedence, and ties resolve to block. A URL with no listed match is blocked if it contains all tokens of a mined
    rule; the highest-confidence rule is reported. Null and empty URLs have no tokens and are allowed. Listed rules
    containing a null are ignored. All rows are returned, including duplicates, and empty input returns no rows. All
    tokens are used regardless of URL length. Existing columns with the output names are replaced and others are kept.
    """
    urls = store(_with_host_and_path(pages.select("url").distinct()))
    listed_rules = store(
        listed_rules.selectExpr(
            f"{ascii_lower('host')} AS domain", "path AS prefix", "verdict"
        ).dropna()
    )
    max_depth = listed_rules.selectExpr(
        r"coalesce(max(size(split(domain, '\\.'))), 1)"
    ).first()[0]
    domains_expr = f"array_distinct(transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n)))"
    url_domains = urls.selectExpr("url", "path", f"explode({domains_expr}) AS domain")
    domain_matches = lookup_join(url_domains, listed_rules, on=["domain"], how="inner")
    matches = domain_matches.filter("startswith(path, prefix)").selectExpr(
        "url",
        "struct(length(domain || prefix) AS length, verdict, domain || prefix AS rule) AS listed",
        "cast(NULL AS struct<confidence double, support double, tokens array<string>>) AS mined",
    )
    if mined_rules is not None:
        mined_matches = _match_mined_rules(
            urls.selectExpr("url", f"{_url_tokens_expr()} AS tokens"), mined_rules
        )
        matches = matches.union(
            mined_matches.selectExpr("url", "NULL AS listed", "mined")
        )
    best_matches = store(
        matches.groupBy("url").agg(
            *exprs("max(listed) AS listed", "max(mined) AS mined")
        )
    )

    keyed_pages = pages.selectExpr(
        "url", f"struct({', '.join(columns_except(pages, *_RESULT_COLUMNS))}) AS page"
    )
    return _with_host_and_path(
        lookup_join(keyed_pages, best_matches, on=["url"], how="left")
    ).selectExpr(
        "page.*",
        "host",
        "path",
        "listed.rule",
        f"coalesce(listed.verdict, if(mined IS NULL, '{ALLOW}', '{BLOCK}')) AS verdict",
        "array_join(sort_array(mined.tokens), ' ') AS mined_rule",
        "mined.confidence",
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host_expr, path_expr = (
        f"coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', {group}), '')"
        for group in (1, 2)
    )
    return df.selectExpr(
        "*", f"{ascii_lower(host_expr)} AS host", f"{path_expr} AS path"
    )


def _url_tokens_expr() -> str:
    """Build SQL for host, path and query tokens, prefixed by URL part. Numeric tokens are dropped as uninformative."""
    parts = {
        "host": "host",
        "path": "path",
        "query": "regexp_extract(url, '^[^?#]*[?]([^#]*)')",
    }
    token_exprs = (
        f"transform(filter(split(lower({part}), {_SEPARATORS}), one -> one RLIKE '[^0-9]'), one -> '{name}:' || one)"
        for name, part in parts.items()
    )
    return f"array_distinct(concat({', '.join(token_exprs)}))"


def _sort_tokens_by_frequency(
    rules: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    rule_tokens = rules.selectExpr(
        "tokens AS unordered", "confidence", "support", "explode(tokens) AS token"
    )
    return (
        rule_tokens.join(frequent_tokens, "token")
        .groupBy("unordered", "confidence", "support")
        .agg(*exprs("sort_array(collect_list(struct(n_urls, token))).token AS tokens"))
        .select("tokens", "confidence", "support")
    )


def _mine_long_url_rules(
    baskets: DataFrame, n_examples: int, min_support_count: int, min_confidence: float
) -> Iterator[DataFrame]:
    """Yield the minimal rules that match a long URL, level by level (Apriori-style), with counts over all URLs.

    An itemset is extended while it is frequent but below the confidence threshold. Each token must also exclude an
    allowed URL that the remaining tokens match. Otherwise, any rule containing the itemset is at least as confident
    without that token. As a result, tokens that always co-occur are never combined beyond pairs.
    """
    basket_aggs = (
        "count_if(blocked) AS n_blocked",
        "count_if(NOT blocked) AS n_allowed",
    )
    distinct_baskets = baskets.groupBy("tokens", "is_long").agg(*exprs(*basket_aggs))
    indexed_baskets = store(
        distinct_baskets.selectExpr("*", "monotonically_increasing_id() AS basket")
    )
    basket_columns = ("basket", "is_long", "n_blocked", "n_allowed")
    basket_itemsets = indexed_baskets.selectExpr(
        *basket_columns, "explode(transform(tokens, token -> array(token))) AS tokens"
    )

    itemset_aggs = (
        "sum(n_blocked) AS n_blocked",
        "sum(n_allowed) AS n_allowed",
        "any(is_long) AS is_long",
    )
    is_rule = f"confidence >= {min_confidence}D"
    frontier = None
    while True:
        candidates = (
            basket_itemsets.groupBy("tokens")
            .agg(*exprs(*itemset_aggs))
            .filter(f"is_long AND n_blocked >= {min_support_count}")
        )
        if frontier is not None:
            candidates = _prune_itemsets(store(candidates), frontier)
        candidates = store(
            candidates.selectExpr(
                "*", "n_blocked / (n_blocked + n_allowed) AS confidence"
            )
        )
        yield candidates.filter(is_rule).selectExpr(
            "tokens", "confidence", f"n_blocked / {n_examples} AS support"
        )

        frontier = candidates.filter(f"NOT {is_rule}")
        if frontier.isEmpty():
            return
        basket_itemsets = _extend_itemsets(
            lookup_join(
                basket_itemsets, frontier.select("tokens"), on=["tokens"], how="semi"
            )
        )


def _prune_itemsets(candidates: DataFrame, previous_level: DataFrame) -> DataFrame:
    """Keep the k-itemsets whose (k-1)-subsets are all in ``previous_level`` and each match more allowed URLs."""
    subsets = candidates.selectExpr(
        "*", "explode(transform(tokens, token -> array_remove(tokens, token))) AS part"
    )
    previous_counts = previous_level.selectExpr(
        "tokens AS part", "n_allowed AS part_allowed"
    )
    valid_subsets = lookup_join(
        subsets, previous_counts, on=["part"], how="inner"
    ).filter("part_allowed > n_allowed")
    return (
        valid_subsets.groupBy(*candidates.columns)
        .count()
        .filter("count = size(tokens)")
        .drop("count")
    )


def _extend_itemsets(basket_itemsets: DataFrame) -> DataFrame:
    """Generate (k+1)-itemsets within each basket by merging pairs of k-itemsets that differ only in the last token."""
    basket_columns = columns_except(basket_itemsets, "tokens")
    split_itemsets = basket_itemsets.selectExpr(
        *basket_columns,
        "slice(tokens, 1, size(tokens) - 1) AS stem",
        "element_at(tokens, -1) AS ending",
    )
    prefix_groups = split_itemsets.groupBy(*basket_columns, "stem").agg(
        *exprs("sort_array(collect_list(ending)) AS endings")
    )
    return (
        repartition_full(
            store(prefix_groups.filter("size(endings) > 1")), "basket", "stem"
        )
        .selectExpr("*", "posexplode(endings) AS (place, one)")
        .selectExpr(
            *basket_columns,
            "stem",
            "one",
            "explode(slice(endings, place + 2, size(endings))) AS other",
        )
        .selectExpr(*basket_columns, "concat(stem, array(one, other)) AS tokens")
    )


def _match_mined_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are a subset of the row's ``tokens``, adding the rule as ``mined``."""
    rule_index = rules.selectExpr(
        "tokens[0] AS token", "struct(confidence, support, tokens) AS mined"
    )
    candidates = lookup_join(
        df.selectExpr("*", "explode(tokens) AS token"),
        rule_index,
        on=["token"],
        how="inner",
    )
    return candidates.filter("size(array_except(mined.tokens, tokens)) = 0")
