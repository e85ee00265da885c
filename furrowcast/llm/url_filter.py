"""Filter URLs using site allow/block rules and association rules mined from labelled URLs.

Spark's FP-growth finds frequent itemsets of tokens among unwanted URLs. Itemsets that meet the
confidence threshold become rules, which are matched through an inverted index keyed on each rule's
rarest token.
"""

import math
import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    forall,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from furrowcast.llm.frames import (
    broadcast_if_small,
    named_struct,
    store,
    text_or_empty,
    with_fields,
)
from furrowcast.sources.tables import get_shuffle_task_count

ALLOW, BLOCK = "allow", "block"
SITE_RULE_SCHEMA = "host string, path string, verdict string"
MINED_RULE_SCHEMA = (
    "items array<string>, anchor string, support long, confidence double"
)


@dataclass(frozen=True)
class MiningSettings:
    """Support and confidence thresholds for association rule mining.

    A rule must match at least a `min_support` fraction of the unwanted URLs, and at least
    `min_count` of them. At least a `min_confidence` fraction of its matches must be unwanted.
    """

    min_support: float = 0.002
    min_count: int = 3
    min_confidence: float = 0.9


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first :// up to /, ? or #; empty if missing."""
    host = regexp_extract(text_or_empty(url), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query and fragment; empty if the URL has no host part."""
    return regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column) -> Column:
    """Split a URL into distinct tokens like `host:casino` or `path:tag`. Numbers become 0."""

    def tokenize(part: str, text: Column) -> Column:
        normalized = regexp_replace(lower(text), "[0-9]+", "0")
        words = regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    query = regexp_extract(text_or_empty(url), "://[^?#]*([^#]*)", 1)
    parts = {"host": url_host(url), "path": url_path(url), "query": query}
    return array_distinct(
        concat(*[tokenize(part, text) for part, text in parts.items()])
    )


def mine_url_rules(
    labelled: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine rules (items, anchor, support, confidence) from `url` and boolean `unwanted` columns.

    `anchor` is the rule's rarest item. Rules that are supersets of another rule are pruned.
    Rows with nulls are dropped and the input is deduplicated. The result is empty if there are
    too few unwanted URLs.

    URLs and their token lists are never truncated. Three lossless optimizations keep the FP-growth
    baskets small: removing tokens that are rules on their own, removing tokens present in every
    wanted URL, and collapsing tokens that always co-occur into a single item.
    """
    distinct = (
        labelled.select("url", col("unwanted").cast("boolean")).dropna().distinct()
    )
    examples = store(
        distinct.withColumn("tokens", url_tokens(col("url"))), "labelled-urls"
    )
    n_unwanted, n_wanted = examples.selectExpr(
        "count_if(unwanted)", "count_if(!unwanted)"
    ).first()
    min_count = max(1, settings.min_count, math.ceil(settings.min_support * n_unwanted))

    by_token = examples.withColumn("token", explode("tokens")).groupBy("token")
    token_stats = by_token.agg(
        count("*").alias("n_urls"),
        count_if("unwanted").alias("support"),
        bit_xor(xxhash64("url", "unwanted")).alias("item"),
    )
    tokens = store(token_stats.filter(col("support") >= min_count), "url-tokens")
    confidence = (col("support") / col("n_urls")).alias("confidence")
    is_rule = confidence >= settings.min_confidence
    singletons = tokens.filter(is_rule).selectExpr(
        "array(token) AS items", "support", "n_urls"
    )

    candidates = tokens.filter(~is_rule & (col("n_urls") - col("support") < n_wanted))
    itemsets = _frequent_itemsets(_baskets(examples, candidates), min_count)
    expanded = _expand_itemsets(
        _minimal_itemsets(store(itemsets.filter(is_rule), "itemsets")), candidates
    )
    rules = singletons.unionByName(expanded).select(
        sort_array("items").alias("items"),
        expr("items[0] AS anchor"),
        "support",
        confidence,
    )
    return store(rules, "url-rules")


def filter_urls(
    pages: DataFrame, site_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and the best mined rule to pages (page_id, url).

    A site rule (host, path, verdict) matches URLs on its host or any subdomain by path prefix. The
    longest match becomes `rule` and sets the verdict; block wins ties. Other URLs are blocked if a
    mined rule matches. `mined_rule` and `confidence` come from the highest-confidence match.

    A null URL, or one without ://, has an empty host and path and is allowed. A null rule path is
    treated as empty. Site rules with no host, or a verdict other than allow or block, are ignored.
    URLs are never truncated, and duplicate pages each get a verdict. Other columns are passed
    through unless their names collide with an output column.
    """
    page_key = struct(pages["page_id"].alias("id"), pages["url"].alias("url"))
    urls = pages.select(page_key.alias("page"), "url")
    evidence = struct("confidence", "support", "items").alias("mined")
    mined = _match_rules(
        urls.select("page", url_tokens(col("url")).alias("tokens")), mined_rules
    )
    hits = _match_site_rules(urls, site_rules).unionByName(
        mined.select("page", evidence), allowMissingColumns=True
    )
    best = hits.groupBy("page").agg(
        F.max("site").alias("site"), F.max("mined").alias("mined")
    )
    matches = store(best, "url-matches")

    mined_verdict = when(matches["mined"].isNull(), ALLOW).otherwise(BLOCK)
    result_fields = named_struct(
        host=url_host(pages["url"]),
        path=url_path(pages["url"]),
        rule=matches["site"]["rule"],
        verdict=coalesce(matches["site"]["verdict"], mined_verdict),
        mined_rule=matches["mined"]["items"],
        confidence=matches["mined"]["confidence"],
    )
    # Force a sort-merge join: the matches grow with the pages and must not be broadcast.
    joined = pages.join(matches.hint("merge"), page_key == matches["page"], "left")
    return with_fields(pages, result_fields, joined)


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rows to rules on the anchor token, keeping pairs where `tokens` contains all items."""
    candidates = df.withColumn("anchor", explode("tokens"))
    joined = candidates.join(broadcast_if_small(rules), "anchor")
    return joined.filter(forall("items", lambda item: array_contains("tokens", item)))


def _baskets(examples: DataFrame, tokens: DataFrame) -> DataFrame:
    """Build a basket for each labelled URL with multiple items. Item structs sort rarest first."""
    by_token = examples.select("url", "unwanted", explode("tokens").alias("token"))
    items = sort_array(collect_set(struct("n_urls", "item"))).alias("tokens")
    by_url = by_token.join(broadcast_if_small(tokens), "token").groupBy(
        "url", "unwanted"
    )
    return store(by_url.agg(items).filter(size("tokens") > 1).drop("url"), "baskets")


def _frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Mine itemsets in at least `min_count` unwanted URLs, with `support` and total `n_urls`."""
    unwanted = baskets.filter("unwanted")
    if (n_baskets := unwanted.count()) < min_count:
        return unwanted.limit(0).selectExpr(
            "tokens AS items", "0L AS support", "1L AS n_urls"
        )
    fp_growth = FPGrowth(
        itemsCol="tokens",
        minSupport=(min_count - 0.5) / n_baskets,
        numPartitions=get_shuffle_task_count(baskets.sparkSession),
    )
    mined = fp_growth.fit(unwanted).freqItemsets.filter(size("items") > 1)
    indexed = mined.selectExpr(
        "sort_array(items) items", "array_min(items) anchor", "freq support"
    )
    frequent = store(indexed, "frequent-itemsets")

    wanted = (
        baskets.filter("NOT unwanted").groupBy("tokens").agg(count("*").alias("n_urls"))
    )
    counts = _match_rules(wanted, frequent).select("items", "support", "n_urls")
    counts = counts.union(frequent.select("items", "support", "support"))
    return counts.groupBy("items", "support").agg(F.sum("n_urls").alias("n_urls"))


def _minimal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Drop itemsets that are proper supersets of another. Expects a materialized input."""
    indexed = itemsets.selectExpr("items", "items[0] AS anchor")
    supersets = _match_rules(itemsets.selectExpr("items AS tokens"), indexed).filter(
        "tokens != items"
    )
    return itemsets.join(
        supersets.selectExpr("tokens AS items").distinct(), "items", "left_anti"
    )


def _expand_itemsets(itemsets: DataFrame, tokens: DataFrame) -> DataFrame:
    """Expand each itemset into the Cartesian product of its items' tokens, rarest item first."""
    members = tokens.groupBy(struct("n_urls", "item").alias("item")).agg(
        collect_list("token").alias("members")
    )

    def extend(acc: Column, item_tokens: Column) -> Column:
        def append_each_token(prefix: Column) -> Column:
            return transform(item_tokens, lambda token: array_append(prefix, token))

        return flatten(transform(acc, append_each_token))

    groups = sort_array(collect_list(struct("item", "members")))["members"]
    product = aggregate(
        groups, expr("CAST(array(array()) AS array<array<string>>)"), extend
    )
    return (
        itemsets.withColumn("item", explode("items"))
        .join(members, "item")
        .groupBy(*itemsets.columns)
        .agg(product.alias("picks"))
        .select(explode("picks").alias("items"), "support", "n_urls")
    )


def _match_site_rules(urls: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Join each `page` to its matching site rules. The largest `site` struct takes precedence."""
    host = translate("host", string.ascii_uppercase, string.ascii_lowercase)
    rules = site_rules.select(
        host.alias("host"), text_or_empty("path").alias("prefix"), "verdict"
    )
    rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    # Use each domain suffix of the host as a join key, up to the maximum label count of any rule.
    max_labels = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    suffixes = array(
        *[substring_index("host", ".", -n) for n in range(1, max_labels + 1)]
    )
    rule = concat("host", "prefix")
    site = named_struct(length=length(rule), verdict=col("verdict"), rule=rule)
    return (
        urls.withColumns({"host": url_host(col("url")), "path": url_path(col("url"))})
        .withColumn("host", explode(array_distinct(suffixes)))
        .join(broadcast_if_small(rules), "host")
        .filter(col("path").startswith(col("prefix")))
        .select("page", site.alias("site"))
    )
