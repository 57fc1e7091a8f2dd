"""Allow or block pages using a small set of site rules and a URL blocklist of any size.

A blocked Bloom filter built from the blocklist rules out nearly all pages map-side. Only candidate
matches are shuffled to an exact hash join, which eliminates the false positives.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from flawmill.functions.columns import or_blank
from flawmill.llm.bloom import BlockedBloomFilter
from flawmill.operators.frames import (
    checkpoint_and_free,
    materialise_with_stats,
    with_struct_fields,
)
from flawmill.operators.joins import salted_join

ALLOW, BLOCK = "allow", "block"
FILTER_BYTES_PER_URL = 2
MAX_FILTER_BYTES = 64 << 20
# Query parameters used only to track the traffic source.
TRACKING_PARAM_PATTERN = "^(utm_[^=]*|fbclid|gclid|msclkid)(=|$)"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def classify_urls(
    pages_df: DataFrame,
    blocklist_df: DataFrame,
    rules: Mapping[str, str] | None = None,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` per page (``page_id``, ``url``).

    ``rules`` maps ``host/path`` to allow or block. A rule matches its host and all subdomains by path prefix.
    The longest matching rule takes precedence, with ties going to the first. If no rule matches, a page is
    blocked when it is ``listed``: it matches a blocklist ``url`` after ``canonicalise_url`` is applied to both.

    A blocklist too large for ``max_filter_bytes`` only sends more pages to the join. A URL that is null or has no
    ``://`` has an empty host and path and is allowed; in the blocklist it is ignored. Duplicate pages each get a
    row, blocklist entries are deduplicated, null ids stay null, other columns are ignored, and empty input gives
    empty output.
    """
    rules = dict(rules or {})
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise ValueError("A rule maps 'host/path' to 'allow' or 'block'.")
    url = col("url").cast("string")
    join_key = col("canonical")
    blocklist_urls = materialise_with_stats(
        _with_canonical_url(blocklist_df.select(url))
        .select(join_key)
        .dropna()
        .distinct(),
        checkpoint_and_free,
    )
    bloom = BlockedBloomFilter.of(
        blocklist_urls.rows,
        join_key,
        min(blocklist_urls.n_rows * FILTER_BYTES_PER_URL, max_filter_bytes),
    )

    canonical_df = _with_canonical_url(pages_df.select("page_id", url))
    is_candidate = join_key.isNotNull() & bloom.might_contain(join_key)
    candidates_df = checkpoint_and_free(canonical_df.filter(is_candidate))
    joined_df = salted_join(
        candidates_df,
        blocklist_urls.rows.withColumn("found", lit(True)),
        ["canonical"],
        "left",
        "shuffle_hash",
    )
    all_pages_df = joined_df.unionByName(
        canonical_df.filter(~is_candidate), allowMissingColumns=True
    )
    parsed_df = all_pages_df.select(
        "page_id",
        _extract_host(url).alias("host"),
        _extract_url_part(url, 2).alias("path"),
        "found",
    )

    block_rules = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    is_listed = col("found").isNotNull()
    is_blocked = when(col("rule").isNull(), is_listed).otherwise(
        col("rule").isin(block_rules)
    )
    verdict = when(is_blocked, BLOCK).otherwise(ALLOW)
    with_rule_df = parsed_df.withColumn("rule", _find_matching_rule(list(rules)))
    return with_rule_df.withColumns({"verdict": verdict, "listed": is_listed}).drop(
        "found"
    )


def canonicalise_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Remove the scheme, credentials, ``www.``, default ports, duplicate and trailing slashes, tracking parameters
    and the fragment. Lowercase the host and sort the remaining query parameters.
    """
    host = regexp_replace(_extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = regexp_replace(_extract_url_part(url, 2), "/+(?=/|$)", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN),
    )
    query = regexp_replace(array_join(sort_array(parameters), "&"), "^(?=.)", "?")
    return when(_extract_url_part(url, 1) != "", concat(host, path, query))


def _with_canonical_url(df: DataFrame) -> DataFrame:
    return with_struct_fields(
        df, struct(canonicalise_url(col("url")).alias("canonical"))
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(or_blank(url), _URL_PATTERN, group_index)


def _extract_host(url: Column) -> Column:
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def _find_matching_rule(rules: list[str]) -> Column:
    dotted_host = concat(lit("."), "host")
    match_exprs = []
    for rule in sorted(rules, key=len, reverse=True):
        host, _, path = rule.partition("/")
        match_exprs.append(
            when(
                dotted_host.endswith(f".{host}") & col("path").startswith(f"/{path}"),
                rule,
            )
        )
    return coalesce(*match_exprs, lit(None).cast("string"))
