"""Match an organisation's software inventory against the advisories.

Hosts are never joined directly to advisories. Installations are deduplicated to distinct releases, and findings are
aggregated per release before joining back to hosts, so a product installed everywhere adds only one row per host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    translate,
    trim,
    when,
    zeroifnull,
)

from flawmill.functions import versions
from flawmill.functions.columns import (
    extract_group,
    first_matching_label,
    alias_columns,
    or_blank,
    struct_of,
)
from flawmill.functions.names import name_key, vendor_stem
from flawmill.operators.affected import explode_affected_versions
from flawmill.operators.current import current_advisories
from flawmill.operators.documents import parse_published_documents
from flawmill.operators.frames import (
    MaterialisedFrame,
    checkpoint,
    materialise_with_stats,
    union_with_label,
    with_struct_fields,
)
from flawmill.operators.joins import join_dimension, salted_join
from flawmill.operators.ordered import with_range_chunks, global_row_number
from flawmill.sources.tables import read_for_parsing, read_table

AFFECTED, UNDECIDED = "affected", "undecided"
NAME = ["vendor_key", "product_key"]
RELEASE_KEYS = [*NAME, "installed_version"]
MAX_NAME_DISTANCE = 2
_SUGGESTION_COLUMNS = ["suggested_vendor", "suggested_product"]
# A block is the set of known names that share a ``stem`` in one ``part`` (vendor or product).
_BLOCKING_KEYS = ["part", "stem"]
# Stem prefix length for candidate generation. Truncating loses no matches and caps the join keys for a long name.
_INDEXED_CHARS = 14
# Number of prefix variants with up to two deletions. Blocks up to this size are cheaper to compare exhaustively.
_MAX_DELETION_VARIANTS = 1 + _INDEXED_CHARS * (_INDEXED_CHARS + 1) // 2
# Sentinels that sort before and after every release.
_BEFORE_ALL, _AFTER_ALL = [-1], [10**9]


def get_installed_releases(inventory: DataFrame) -> MaterialisedFrame:
    """Return distinct releases with non-null vendor and product keys, their ``n_hosts`` and parsed version ``numbers``."""
    releases = (
        _normalize_inventory(inventory)
        .dropna(subset=NAME)
        .groupBy(RELEASE_KEYS)
        .agg(count_distinct("host_id").alias("n_hosts"))
    )
    return materialise_with_stats(
        releases.withColumn("numbers", _extract_release(col("installed_version")))
    )


def match_installed_releases(
    documents: DataFrame, installed: MaterialisedFrame, origin: str = "file_path"
) -> DataFrame:
    """Match version statements in parsed documents to installed releases, returning affected and undecided pairs.

    Only simple formats are parsed, since a misparsed range could mark a host as safe: a numeric version with an optional
    numeric or open upper bound, '< B', '>= A, < B', 'B and older' and '*'. Other formats leave the product undecided.
    """
    version = col("version")
    range_end = col("range_end")
    exclusive_end = _extract_release(version, "(?:>= .*, )?< {}")
    inclusive_end = _extract_release(version, "{}(?: and older)?")
    is_unbounded_below = coalesce(
        _extract_release(version, "< {}"), _extract_release(version, "{} and older")
    ).isNotNull()
    free_text_start = when(is_unbounded_below, lit(_BEFORE_ALL)).otherwise(
        _extract_release(version, ">= {}, < [^ ]*")
    )
    explicit_stop = when(
        col("end_included"), _next_version_bound(_extract_release(range_end))
    ).otherwise(_extract_release(range_end))
    bounds = struct_of(
        covers_all=(version == "*") & range_end.isNull(),
        start=coalesce(
            _extract_release(version), when(range_end.isNull(), free_text_start)
        ),
        stop=when(
            range_end.isNull(),
            coalesce(exclusive_end, _next_version_bound(inclusive_end)),
        )
        .when(range_end == "*", lit(_AFTER_ALL))
        .otherwise(explicit_stop),
    )
    ranges = with_struct_fields(_extract_affected_statements(documents, origin), bounds)
    ranges = checkpoint(
        ranges.select(*NAME, origin, "cve_id", "covers_all", "start", "stop")
    )
    installed_version = col("numbers")
    start = col("start")
    stop = col("stop")
    verdict_conditions = {
        AFFECTED: col("covers_all")
        | ((start <= installed_version) & (installed_version < stop)),
        UNDECIDED: start.isNull() | stop.isNull() | installed_version.isNull(),
    }
    matches = (
        join_dimension(ranges, installed, NAME)
        .withColumn("verdict", first_matching_label(verdict_conditions))
        .dropna(subset="verdict")
    )
    return matches.select(*RELEASE_KEYS, origin, "cve_id", "verdict", "n_hosts")


def find_open_advisories(inventory: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per installed release and matching advisory; 'affected' takes precedence over 'undecided'."""
    matches = match_installed_releases(
        parse_published_documents(files), get_installed_releases(inventory)
    )
    worst_verdicts = matches.groupBy(*RELEASE_KEYS, "cve_id", "n_hosts").agg(
        F.min("verdict").alias("verdict")
    )
    return worst_verdicts.select(*RELEASE_KEYS, "cve_id", "verdict", "n_hosts")


def rank_hosts_by_patch_priority(
    inventory: DataFrame, files: DataFrame, records: DataFrame
) -> DataFrame:
    """Count findings per host and rank hosts (``place``) by KEV count, SSVC 'Act' count, max score, then total findings."""
    is_affected = col("verdict") == AFFECTED
    count_conditions = {
        "n_findings": is_affected,
        "n_kev": is_affected & col("cisa_kev"),
        "n_act": is_affected & (col("ssvc_decision") == "Act"),
        "n_undecided": ~is_affected,
    }
    release_findings = materialise_with_stats(
        find_open_advisories(inventory, files)
        .join(
            current_advisories(records, "cisa_kev", "ssvc_decision", "score"),
            "cve_id",
            "left",
        )
        .groupBy(RELEASE_KEYS)
        .agg(
            F.max(when(is_affected, col("score"))).alias("max_score"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    host_findings = (
        join_dimension(
            _normalize_inventory(inventory).distinct(),
            release_findings,
            RELEASE_KEYS,
            "left",
        )
        .groupBy("host_id")
        .agg(
            count_distinct(when(col("n_findings") > 0, struct(*NAME))).alias(
                "n_products"
            ),
            F.max("max_score").alias("max_score"),
            *(zeroifnull(F.sum(name)).alias(name) for name in count_conditions),
        )
    )
    sort_keys = (
        col("n_kev"),
        col("n_act"),
        coalesce("max_score", lit(-1.0)),
        col("n_findings"),
    )
    order_by = ["calm", "host_id"]
    chunked = with_range_chunks(
        host_findings.withColumn("calm", struct(*(0 - key for key in sort_keys))),
        order_by,
    )
    rank = global_row_number(chunked, order_by).alias("place")
    return chunked.select(
        "host_id",
        rank,
        "n_findings",
        "n_products",
        "n_kev",
        "n_act",
        "max_score",
        "n_undecided",
    )


def find_unmatched_names(inventory: DataFrame, files: DataFrame) -> DataFrame:
    """Return installed names that match no affected statement, with the closest known name within two edits by stem."""
    advisory_count = count_distinct("cve_id").alias("n_advisories")
    known = checkpoint(
        _extract_affected_statements(parse_published_documents(files))
        .groupBy(NAME)
        .agg(advisory_count)
    )
    installed_names = (
        _normalize_inventory(inventory)
        .fillna("")
        .groupBy(NAME)
        .agg(count_distinct("host_id").alias("n_hosts"))
    )
    unmatched = checkpoint(installed_names.join(known, NAME, "left_anti"))

    complete_names = unmatched.filter(
        (col("vendor_key") != "") & (col("product_key") != "")
    ).select(NAME)
    best_match = F.min(
        struct("distance", -col("n_advisories"), *_SUGGESTION_COLUMNS)
    ).alias("best")
    suggestions = (
        _fuzzy_match_names(complete_names, known).groupBy(NAME).agg(best_match)
    )
    best_match_columns = (f"best.{name}" for name in (*_SUGGESTION_COLUMNS, "distance"))
    return unmatched.join(suggestions, NAME, "left").select(
        *NAME, "n_hosts", *best_match_columns
    )


def inventory_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the open advisories of every installed product and version, with the number of hosts that run it."""
    return find_open_advisories(*_read_inputs(spark, data_dir))


def host_patch_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hosts by the exploitation and severity of their open advisories, to decide which to patch first."""
    return rank_hosts_by_patch_priority(
        *_read_inputs(spark, data_dir), read_table(spark, data_dir, "year_records")
    )


def inventory_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List installed software that matches no advisory, with a suggested name, so it is not assumed to be safe."""
    return find_unmatched_names(*_read_inputs(spark, data_dir))


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "installed_software"), read_for_parsing(
        spark, data_dir, "advisory_files"
    )


def _build_join_keys() -> dict[str, Column]:
    """Build normalized vendor and product join keys, replacing the underscores that scanners often use for spaces."""
    return {
        f"{name}_key": name_key(translate(name, "_", " "))
        for name in ("vendor", "product")
    }


def _normalize_inventory(inventory: DataFrame) -> DataFrame:
    return inventory.select(
        "host_id",
        *alias_columns(_build_join_keys()),
        or_blank(trim("version")).alias("installed_version"),
    )


def _extract_affected_statements(
    documents: DataFrame, origin: str = "file_path"
) -> DataFrame:
    affected_statements = explode_affected_versions(documents, origin=origin).filter(
        col("status") == AFFECTED
    )
    return affected_statements.withColumns(_build_join_keys()).dropna(
        subset=["cve_id", *NAME]
    )


def _extract_release(text: Column, pattern: str = "{}") -> Column:
    """Parse the release at the ``{}`` placeholder in ``pattern``, allowing a leading 'v'. Return null if none matches."""
    return versions.parse_release(extract_group(text, pattern.format("v?([0-9.]+)")))


def _next_version_bound(version_parts: Column) -> Column:
    return array_append(version_parts, 0)


def _fuzzy_match_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """Pair each name with all known names within two edits, adding their ``distance``. May return duplicate pairs.

    A match has vendor stems at most one edit apart or equal product stems, so only those blocks are searched,
    comparing the other stem. Large blocks are also joined on deletion variants to limit candidates to similar names.
    """
    vendor, product = (vendor_stem(col(name)) for name in NAME)
    vendor_matches = _fuzzy_match_vendors(names, known)
    vendor_queries = salted_join(
        names.withColumns({"own": vendor, "asked": product}),
        vendor_matches,
        ["own"],
        "inner",
    )
    product_queries = names.withColumns(
        {"stem": product, "asked": vendor, "spent": lit(0)}
    )
    queries = union_with_label(
        {"vendor": vendor_queries.drop("own"), "product": product_queries}, "part"
    )
    blocks = {
        "vendor": known.withColumns({"stem": vendor, "offered": product}),
        "product": known.withColumns({"stem": product, "offered": vendor}),
    }
    candidates = union_with_label(blocks, "part").withColumnsRenamed(
        dict(zip(NAME, _SUGGESTION_COLUMNS, strict=True))
    )
    large_blocks = materialise_with_stats(
        candidates.groupBy(_BLOCKING_KEYS)
        .count()
        .filter(col("count") > _MAX_DELETION_VARIANTS)
    )

    def explode_prefix_variants(
        rows: DataFrame, stem_column: str, max_deletions: Column
    ) -> DataFrame:
        # Names in a small block all get the empty string as their variant, so every pair is compared.
        prefix = when(
            isnotnull("count"), substring(stem_column, 1, _INDEXED_CHARS)
        ).otherwise("")
        return _explode_deletion_variants(
            join_dimension(rows, large_blocks, _BLOCKING_KEYS, "left"),
            prefix,
            max_deletions,
        )

    return (
        explode_prefix_variants(queries, "asked", MAX_NAME_DISTANCE - col("spent"))
        .join(
            explode_prefix_variants(candidates, "offered", lit(MAX_NAME_DISTANCE)).hint(
                "merge"
            ),
            [*_BLOCKING_KEYS, "spelling"],
        )
        .withColumn("distance", col("spent") + levenshtein("asked", "offered"))
        .filter(col("distance") <= MAX_NAME_DISTANCE)
        .select(*NAME, *_SUGGESTION_COLUMNS, "n_advisories", "distance")
    )


def _fuzzy_match_vendors(names: DataFrame, known: DataFrame) -> DataFrame:
    """Pair each input vendor stem (``own``) with every known ``stem`` within one edit; ``spent`` is the edit distance."""

    def explode_vendor_variants(rows: DataFrame, stem_column: str) -> DataFrame:
        stems = rows.select(
            vendor_stem(col("vendor_key")).alias(stem_column)
        ).distinct()
        # A single deletion yields only one variant per character, so a longer prefix can be indexed.
        return _explode_deletion_variants(
            stems, substring(stem_column, 1, _MAX_DELETION_VARIANTS), lit(1)
        )

    pairs = (
        explode_vendor_variants(names, "own")
        .join(explode_vendor_variants(known, "stem").hint("merge"), "spelling")
        .drop("spelling")
    )
    return (
        pairs.withColumn("spent", levenshtein("own", "stem"))
        .filter(col("spent") <= 1)
        .distinct()
    )


def _explode_deletion_variants(
    rows: DataFrame, text: Column, max_deletions: Column
) -> DataFrame:
    """Return one row per variant (``spelling``) of ``text`` with up to ``max_deletions`` deletions, capped at two.

    Strings within that edit distance share at least one variant, as do their prefixes.
    """
    variant = col("spelling")
    past_end = length(variant) + 1

    def delete_char_at(position: Column) -> Column:
        return overlay(variant, lit(""), position, lit(1))

    exploded = rows.withColumns({"spelling": text, "place": lit(1)})
    for iteration in range(MAX_NAME_DISTANCE):
        # Delete from left to right; the position past the end means no deletion.
        positions = sequence(
            when(max_deletions > iteration, col("place")).otherwise(past_end), past_end
        )
        exploded = exploded.withColumn("place", explode(positions)).withColumn(
            "spelling", delete_char_at(col("place"))
        )
    return exploded.drop("place")
