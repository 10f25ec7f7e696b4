"""Allow or block pages based on their URL and its aliases.

Redirects and canonical links make URLs aliases of each other. A block propagates through each
connected component of aliases, so a blocked site cannot bypass the filter with another URL.
"""

import html
import re
from collections.abc import Iterator
from contextlib import suppress
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    nullif,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from wirewatch.llm.components import connected_components
from wirewatch.llm.frames import Columns, map_slices, settle, sanitize_text
from wirewatch.llm.salting import join_salted

RULE_SCHEMA = "verdict string, host string, path string"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Comments and scripts are matched too, so that tags inside them are skipped.
_TAG_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<script\b.*?(?:</script|\Z)|<(base|link|meta)\s([^<>]*)",
    re.I | re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?"""
)
_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.I
)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return translate(_url_part(url, 1), _UPPER_CASE, _UPPER_CASE.lower())


def url_path(url: Column) -> Column:
    """Extract the path: everything after the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate each row of ``pages`` (``page_id``, ``url``, ``html``) against ``rules``.

    A rule (:data:`RULE_SCHEMA`) is either ``allow`` or ``block``. It matches URLs on its host or
    any subdomain by path prefix. The longest match takes precedence, and ties go to ``allow``.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias``. A page
    that matches a rule gets that rule's verdict. An unmatched page is blocked if aliases connect it
    to a blocked URL, crawled or not, which is reported in ``blocked_alias``. An explicitly allowed
    URL neither inherits nor propagates a block. Aliases come from canonical links, meta refresh
    tags and ``redirects``, which has two URL columns; scheme and fragment are ignored.

    A URL that is null or lacks ``://`` has an empty host and path, no aliases, and is allowed. Null
    HTML has no links. Rows with null or duplicate ids are evaluated normally. Rules containing a
    null are ignored, as are other columns.
    """
    links = extract_aliases(pages)
    links = settle(links if redirects is None else links.union(redirects).dropna())
    urls = pages.select(sanitize_text("url").alias("url"))
    urls = urls.union(links.select(explode(array("url", "target")))).distinct()
    rule_matches = settle(_match_rules(urls, rules))

    url = col("url")
    inherited_block = when(col("rule").isNull(), col("blocked_alias"))
    alias_verdict = when(inherited_block.isNull(), "allow").otherwise("block")
    page_urls = pages.select("page_id", sanitize_text("url").alias("url"))
    key_counts = page_urls.groupBy(_normalize_url(url)).count()
    page_verdicts = join_salted(page_urls, rule_matches, "url", "left").withColumn(
        "node", _normalize_url(url)
    )
    return join_salted(
        page_verdicts,
        settle(_propagate_block_verdicts(links, rule_matches)),
        "node",
        "left",
        key_counts,
    ).select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        "rule",
        coalesce("verdict", alias_verdict).alias("verdict"),
        inherited_block.alias("blocked_alias"),
    )


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Return ``url`` and the absolute ``target`` of each canonical link and meta refresh tag."""

    def extract_links(batch: pa.RecordBatch) -> Columns:
        rows = zip(batch["url"].to_pylist(), batch["html"].to_pylist())
        links = [
            (url, target)
            for url, page in rows
            for target in _extract_alias_targets(url, page)
        ]
        return {
            "url": [url for url, _ in links],
            "target": [target for _, target in links],
        }

    candidates = pages.where(col("html").rlike("(?i)canonical|refresh"))
    candidates = candidates.select(
        sanitize_text("url").alias("url"), sanitize_text("html").alias("html")
    )
    return map_slices(candidates, extract_links, "url string, target string", by="html")


def _extract_alias_targets(url: str, page: str) -> Iterator[str]:
    base_url = url
    for tag, raw_attrs in _TAG_PATTERN.findall(page):
        attrs = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        tag, target = tag.lower(), None
        if tag == "meta" and attrs.get("http-equiv", "").lower() == "refresh":
            target = (
                refresh := _REFRESH_PATTERN.match(attrs.get("content", ""))
            ) and refresh[1]
        elif tag == "base" or "canonical" in attrs.get("rel", "").lower().split():
            target = attrs.get("href")
        # Skip malformed URLs.
        with suppress(ValueError):
            if target and tag == "base":
                base_url = urljoin(url, html.unescape(target.strip()))
            elif target:
                yield urljoin(base_url, html.unescape(target.strip()))


def _url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))


def _normalize_url(url: Column) -> Column:
    """Return a URL without its scheme and fragment, or null if it has no host."""
    path = coalesce(nullif(url_path(url), lit("")), lit("/"))
    return concat(nullif(url_host(url), lit("")), path, _url_part(url, 3))


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matched ``url`` with its best ``rule`` and ``verdict``, joined on host suffix."""
    rules = rules.select("verdict", "host", "path").dropna()
    max_labels = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    host = url_host(col("url"))
    suffixes = array(
        *(
            substring_index(host, ".", -n_labels)
            for n_labels in range(1, max_labels + 1)
        )
    )
    rule = concat("host", "path")
    sort_key = struct((-length(rule)).alias("shortness"), "verdict", rule.alias("rule"))
    urls_by_suffix = urls.select("url", explode(array_distinct(suffixes)).alias("host"))
    return (
        join_salted(urls_by_suffix, rules, "host")
        .where(url_path(col("url")).startswith(col("path")))
        .groupBy("url")
        .agg(F.min(sort_key).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def _propagate_block_verdicts(links: DataFrame, rule_matches: DataFrame) -> DataFrame:
    """Map each ``node`` of a blocked component to its minimum blocked URL, ``blocked_alias``."""
    verdicts = rule_matches.select(
        _normalize_url(col("url")).alias("node"), "verdict"
    ).distinct()
    allowed = verdicts.where(col("verdict") == "allow").select("node")
    edges = links.select(
        *(_normalize_url(col(endpoint)).alias(endpoint) for endpoint in links.columns)
    )
    for endpoint in links.columns:
        edges = edges.join(allowed.toDF(endpoint), endpoint, "anti")

    components = connected_components(edges)
    blocked_components = (
        verdicts.where(col("verdict") == "block")
        .join(components, "node", "left")
        .groupBy(coalesce("component", "node").alias("component"))
        .agg(F.min("node").alias("blocked_alias"))
    )
    aliases = join_salted(components, blocked_components, "component")
    return aliases.select("node", "blocked_alias").union(blocked_components)
