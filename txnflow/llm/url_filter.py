"""URL allow and block rules, with blocks propagated to the aliases of a blocked page.

Alias groups are the connected components of the graph of redirects and canonical links. If a rule
blocks any URL in a group, the others are blocked too, unless a rule explicitly allows them. Allow
rules do not propagate, since any page can point to an allowed URL.
"""

import html
import re
from collections.abc import Iterable, Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnflow.functions.expressions import aliased_columns, text
from txnflow.graph.components import connected_components
from txnflow.llm.batches import Columns, map_batches
from txnflow.scaling.joins import lookup
from txnflow.sources.literal import create_literal_df
from txnflow.sources.scratch import ScratchDir, materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = (
    StructType().add("action", "string").add("host", "string").add("path", "string")
)

# Query parameters that identify the traffic source rather than the requested content.
TRACKING_PARAMETER_PATTERN = "(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)\??([^#]*)"
# Also match comments and scripts, so that any tags inside them are skipped.
_HEAD_TAGS_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta|base)\s[^<>]*+)>)"
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?"""
)
_REFRESH_TARGET_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


def parse_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """A table of rules from pairs such as `("block", "example.org/es/")`."""
    rows = []
    for action, rule in rules:
        if action not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {action!r}")
        host, slash, path = rule.partition("/")
        rows.append({"action": action, "host": host, "path": slash + path})
    return create_literal_df(spark, RULE_SCHEMA, rows)


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, `rule`, `verdict` and `blocked_as` for each page.

    `rules` has `action`, `host` and `path`, and may be of any size. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule wins, and allow wins
    ties. A page with no matching rule is blocked if one of its aliases is (reported in
    `blocked_as`), and allowed otherwise. Aliases come from `extract_page_links` and `redirects`,
    a crawler's `url` and `target` pairs; they need not have been crawled. URLs differing only in
    scheme, `www.`, default port, trailing slash, fragment or tracking parameters are also aliases.

    A null URL, or one without `://`, has an empty host and path, no aliases, and is allowed. Rules
    and redirects containing a null are ignored. Duplicate rows get the same verdict, and other
    columns are not read. The HTML is scanned once and never shuffled.
    """
    rules = rules.dropna(subset=RULE_SCHEMA.names).selectExpr(
        "action", f"{_ascii_lower('host')} AS host", "path"
    )
    with ScratchDir(pages.sparkSession) as scratch:
        links = extract_page_links(pages)
        if redirects is not None:
            links = links.unionByName(redirects.select("url", "target"))
        links = scratch.store(
            links.filter("contains(url, '://') AND contains(target, '://')")
        )
        page_urls = scratch.store(_with_url_parts(pages.select("page_id", "url")))
        link_urls = _with_url_parts(
            links.selectExpr("explode(array(url, target)) AS url")
        )
        rule_matches = scratch.store(
            _match_rules(
                page_urls.drop("page_id").unionByName(link_urls).drop("url"),
                rules,
                scratch,
            )
        )
        blocked_aliases = scratch.store(
            _find_blocked_aliases(rule_matches, links, scratch)
        )

        joined_df = lookup(
            page_urls, rule_matches, ["node", "host", "path"], "page_id", how="left"
        )
        joined_df = lookup(joined_df, blocked_aliases, ["node"], "page_id", how="left")
        return materialize(
            joined_df.selectExpr(
                *("page_id", "url", "host", "path", "rule"),
                f"coalesce(action, IF(blocked_as IS NULL, '{ALLOW}', '{BLOCK}')) AS verdict",
                "IF(rule IS NULL, blocked_as, NULL) AS blocked_as",
            )
        )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return the `url` and absolute `target` of each canonical link and meta refresh in `html`."""

    def extract_links(batch: pa.RecordBatch) -> Iterator[Columns]:
        links = [
            (url, target)
            for url, tags in zip(batch["url"].to_pylist(), batch["tags"].to_pylist())
            for target in _extract_link_targets(url, tags)
        ]
        yield {
            "url": [url for url, _ in links],
            "target": [target for _, target in links],
        }

    tags_expr = f"regexp_extract_all(html, {text(_HEAD_TAGS_PATTERN)})"
    tags_df = pages.dropna(subset=["url", "html"]).selectExpr(
        "url",
        f"filter({tags_expr}, tag -> tag RLIKE '(?i)^base|canonical|refresh') AS tags",
    )
    return map_batches(tags_df, extract_links, "url string, target string")


def _extract_link_targets(url: str, tags: list[str]) -> Iterator[str]:
    base_url = None
    for tag in tags:
        (tag_name, _), *attributes = [
            (key.lower(), html.unescape("".join(values)).strip())
            for key, *values in _ATTRIBUTE_PATTERN.findall(tag)
        ]
        get_attribute = dict(reversed(attributes)).get
        try:
            if tag_name == "base":
                base_url = base_url or urljoin(url, get_attribute("href", ""))
            elif (
                tag_name == "link"
                and "canonical" in get_attribute("rel", "").lower().split()
            ):
                yield (
                    urljoin(base_url or url, get_attribute("href"))
                    if get_attribute("href")
                    else url
                )
            elif (
                tag_name == "meta"
                and get_attribute("http-equiv", "").lower() == "refresh"
            ):
                if refresh_match := _REFRESH_TARGET_PATTERN.match(
                    get_attribute("content", "")
                ):
                    yield urljoin(base_url or url, refresh_match[1].strip())
        except ValueError:
            # Skip malformed URLs.
            continue


def _ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _extract_url_part(url: str, group: int) -> str:
    return f"coalesce(regexp_extract({url}, {text(_URL_PARTS_PATTERN)}, {group}), '')"


def _canonicalize_url(url: str) -> str:
    """Return a SQL expression that normalizes equivalent URLs to one canonical form."""
    host = f"regexp_replace({_ascii_lower(_extract_url_part(url, 1))}, '^(.*@)?(www[.])?|[.]?(:80|:443)?$', '')"
    parameters = f"""filter(
        split({_extract_url_part(url, 3)}, '&'), p -> p <> '' AND p NOT RLIKE '^{TRACKING_PARAMETER_PATTERN}'
    )"""
    query = f"nullif(array_join({parameters}, '&'), '')"
    return f"concat_ws('?', {host} || trim(TRAILING '/' FROM {_extract_url_part(url, 2)}), {query})"


def _with_url_parts(urls: DataFrame) -> DataFrame:
    parts = aliased_columns(
        host=_ascii_lower(_extract_url_part("url", 1)),
        path=_extract_url_part("url", 2),
        node=_canonicalize_url("url"),
    )
    return urls.select("*", *parts)


def _match_rules(urls: DataFrame, rules: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the highest-priority `rule` and its `action` for each distinct URL that matches one.

    A URL is joined only on the path prefixes whose length occurs among its domain's rules, so the
    cost depends on the number of distinct prefix lengths rather than on the number of rules.
    """
    rules, rule_stats = scratch.store_and_measure(
        rules.filter(f"action IN ('{ALLOW}', '{BLOCK}')")
        .selectExpr("action", "host AS domain", "path AS prefix")
        .distinct(),
        labels="coalesce(max(size(split(domain, '[.]'))), 1)",
    )
    prefix_lengths = scratch.store(
        rules.groupBy("domain").agg(
            *aliased_columns(lengths="collect_set(length(prefix))")
        )
    )
    domains_expr = f"transform(sequence(1, {rule_stats['labels']}), n -> substring_index(host, '.', -n))"
    prefixes_expr = (
        "transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))"
    )
    url_domains = urls.filter("host <> ''").selectExpr(
        "*", f"explode(array_distinct({domains_expr})) AS domain"
    )
    url_prefixes = lookup(
        url_domains, prefix_lengths, ["domain"], spread_by="node"
    ).selectExpr(
        "node", "host", "path", "domain", f"explode({prefixes_expr}) AS prefix"
    )
    rule_expr = "domain || prefix"
    return (
        lookup(url_prefixes, rules, ["domain", "prefix"], spread_by="node")
        .groupBy("node", "host", "path")
        .agg(
            *aliased_columns(
                best=f"min(struct(-length({rule_expr}) AS rank, action, {rule_expr} AS rule))"
            )
        )
        .select("node", "host", "path", "best.rule", "best.action")
    )


def _find_blocked_aliases(
    rule_matches: DataFrame, links: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return each `node` whose alias group has a blocked URL, with the smallest as `blocked_as`."""
    edges = scratch.store(
        links.select(
            *aliased_columns(
                src=_canonicalize_url("url"), dst=_canonicalize_url("target")
            )
        )
        .filter("src <> dst")
        .distinct()
    )
    blocked_nodes = rule_matches.filter(f"action = '{BLOCK}'").selectExpr(
        "node", "node AS blocked_as"
    )
    group_members = scratch.store(
        connected_components(edges, scratch)
        .join(blocked_nodes.distinct(), "node", "full")
        .selectExpr("node", "coalesce(leader, node) AS leader", "blocked_as")
    )
    blocked_groups = (
        group_members.dropna()
        .groupBy("leader")
        .agg(*aliased_columns(blocked_as="min(blocked_as)"))
    )
    return lookup(
        group_members.drop("blocked_as"), blocked_groups, ["leader"], spread_by="node"
    ).drop("leader")
