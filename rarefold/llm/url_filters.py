"""URL allow and block rules, with verdicts propagated to the aliases of matching pages.

URL variants, redirects and canonical links form an alias graph, split into connected components.
A URL that matches a rule gets that rule's verdict. Any other URL is blocked if its component
contains a blocked URL and no explicitly allowed one. Only the DataFrame API is used.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefold.functions.columns import columns, named_struct
from rarefold.llm.urls import (
    normalize_url,
    extract_alias_urls,
    extract_host,
    extract_path,
    resolve_url,
)
from rarefold.operators.graph import connected_components
from rarefold.operators.joins import salted_join
from rarefold.runtime.scratch import materialize, release
from rarefold.runtime.sizing import repartition_small_scan

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a DataFrame from a few (`verdict`, `rule`) pairs. Read large rule sets as tables."""
    rows = F.array(
        *(named_struct(verdict=verdict, rule=rule) for verdict, rule in rules)
    )
    return spark.range(1).select(
        F.inline(rows.cast("array<struct<verdict:string,rule:string>>"))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, matching `rule`, `verdict` and `reason`.

    `rules` has a `verdict` and a `rule` such as `example.org/es/`. A rule matches its host and all
    subdomains by path prefix. The longest rule takes precedence, and allow rules win ties.
    Aliases come from each page's HTML and from `redirects` (`url`, `target`), such as a crawl log;
    they may pass through URLs that are not in `pages`. The reason is `rule`, `alias` or `default`.

    A URL that is null or lacks `://` has an empty host and path, no aliases, and is allowed. Null
    HTML has no links, and cycles are safe. Each input row yields one output row, and any input may
    be empty. Other columns are ignored, as are rules with a null or unknown verdict.
    """
    input_pages = pages.select(columns([id_col, url_col, html_col])).toDF(
        "page_id", "url", "html"
    )
    url = F.col("url")
    targets = F.transform(
        extract_alias_urls(F.col("html")), lambda reference: resolve_url(url, reference)
    )
    parsed_pages = materialize(
        repartition_small_scan(input_pages).select(
            "page_id", url, *_location_columns(url), targets.alias("targets")
        ),
        "pages",
    )
    links = parsed_pages.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))

    linked_urls = links.select(F.explode(F.array("url", "target")).alias("url")).select(
        *_location_columns(url)
    )
    scopes = materialize(_best_rule_per_scope(rules), "scopes")
    matches = materialize(
        _match_rules(
            parsed_pages.select(linked_urls.columns).union(linked_urls), scopes
        ),
        "ruled",
    )
    release(scopes)
    direct_verdicts = matches.groupBy("place").agg(
        F.first("rule").alias("rule"), F.first("verdict").alias("own")
    )
    page_verdicts = salted_join(
        parsed_pages.drop("url", "targets"), direct_verdicts, "place", "left"
    )
    page_verdicts = salted_join(
        page_verdicts, _propagate_verdicts(matches, links), "address", "left"
    )
    reason = F.when(F.col("own").isNotNull(), "rule").when(
        F.col("inherited").isNotNull(), "alias"
    )
    return page_verdicts.select(
        *("page_id", "host", "path", "rule"),
        F.coalesce("own", "inherited", F.lit(ALLOW)).alias("verdict"),
        reason.otherwise("default").alias("reason"),
    )


def _location_columns(url: Column) -> list[Column]:
    """Return `host`, `path`, their combined join key `place`, and the graph vertex `address`."""
    host, path = extract_host(url), extract_path(url)
    exprs = {
        "host": host,
        "path": path,
        "place": F.concat(host, path),
        "address": normalize_url(url),
    }
    return [expr.alias(name) for name, expr in exprs.items()]


def _best_rule_per_scope(rules: DataFrame) -> DataFrame:
    """Select the highest-precedence rule (`best`) per `scope`, a `domain` plus a path prefix."""
    rule_url = F.concat(F.lit("://"), "rule")
    domain = extract_host(rule_url)
    precedence = named_struct(
        length=F.length("rule"), allows=F.col("verdict") == ALLOW, rule=F.col("rule")
    )
    return (
        rules.filter(F.col("verdict").isin(ALLOW, BLOCK) & (domain != ""))
        .groupBy(
            domain.alias("domain"),
            F.concat(domain, extract_path(rule_url)).alias("scope"),
        )
        .agg(F.max(precedence).alias("best"))
    )


def _match_rules(locations: DataFrame, scopes: DataFrame) -> DataFrame:
    """Return `place`, `address`, `rule` and `verdict` for each distinct location matching a rule.

    Instead of being compared with every rule for its host, a location is truncated to each of
    their scope lengths and joined on those prefixes, so the work per URL is bounded by its length.
    """
    max_depth = scopes.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array(
        *(F.substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    candidates = locations.distinct().withColumn(
        "domain", F.explode(F.array_distinct(domains))
    )
    prefix_lengths = scopes.groupBy("domain").agg(
        F.collect_set(F.length("scope")).alias("cuts")
    )
    domain_path = F.concat("domain", "path")
    prefixes = (
        salted_join(candidates, prefix_lengths, "domain")
        .withColumn("cut", F.explode("cuts"))
        .filter(F.col("cut") <= F.length(domain_path))
        .select("place", "address", F.left(domain_path, "cut").alias("scope"))
    )
    return (
        salted_join(prefixes, scopes, "scope")
        .groupBy("place", "address")
        .agg(F.max("best").alias("best"))
        .select(
            "place",
            "address",
            "best.rule",
            _verdict(F.col("best.allows")).alias("verdict"),
        )
    )


def _propagate_verdicts(matches: DataFrame, links: DataFrame) -> DataFrame:
    """Return the `inherited` verdict for each `address` whose component contains a rule match."""
    edges = links.select(
        normalize_url(F.col("url")), normalize_url(F.col("target"))
    ).toDF("one", "other")
    components = materialize(connected_components(edges, "one", "other"), "classes")
    components = components.select(F.col("vertex").alias("address"), "component")
    direct_verdicts = matches.groupBy("address").agg(
        F.bool_or(F.col("verdict") == ALLOW).alias("allows")
    )
    by_component = components.join(direct_verdicts, "address").groupBy("component")
    component_verdicts = by_component.agg(F.bool_or("allows").alias("allows"))
    propagated = salted_join(components, component_verdicts, "component").select(
        "address", "allows"
    )
    by_address = direct_verdicts.union(propagated).groupBy("address")
    return by_address.agg(_verdict(F.bool_or("allows")).alias("inherited"))


def _verdict(is_allowed: Column) -> Column:
    return F.when(is_allowed, ALLOW).otherwise(BLOCK)
