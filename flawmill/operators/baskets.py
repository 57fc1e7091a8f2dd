"""Co-occurrence analysis of items in lists, such as the products of an advisory.

The co-occurrence graph is never materialised, because a single list of k items would add O(k^2)
edges. Operators use the item-list membership table instead, with identical lists collapsed into one weighted *basket*.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    equal_null,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from flawmill.functions.columns import alias_columns, struct_of
from flawmill.operators.frames import (
    MaterialisedFrame,
    checkpoint,
    materialise_with_stats,
    get_shuffle_partitions,
)
from flawmill.operators.joins import fits_broadcast, join_dimension

# Long lists are cross-joined in tiles of this many items per side to spread the work across tasks.
TILE_SIZE = 128
ITERATIONS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class Baskets:
    """Weighted baskets built from ``n_lists`` lists. ``members`` has the columns (basket, size, weight, item)."""

    members: DataFrame
    n_lists: int

    @classmethod
    def of(cls, df: DataFrame, items_col: str) -> Baskets:
        """Build baskets from an array column of distinct items, ignoring empty arrays."""
        members = materialise_with_stats(
            df.groupBy(sort_array(items_col).alias("items"))
            .agg(count("*").alias("weight"))
            .withColumn("basket", monotonically_increasing_id())
            .select(
                "basket",
                size("items").alias("size"),
                "weight",
                posexplode("items").alias("position", "item"),
            ),
            n_lists=F.sum(when(col("position") == 0, col("weight"))),
        )
        return cls(members.rows.drop("position"), members.totals["n_lists"] or 0)

    @cached_property
    def items(self) -> MaterialisedFrame:
        """Per-item statistics, one row per item.

        - ``n_lists``: number of lists containing the item;
        - ``strength``: number of other items in those lists, counting duplicates (the weighted degree);
        - ``longest``: (size, basket) of its largest basket; ``longest_single`` is the same for baskets of weight 1;
        - ``wide_set``: 128-bit fingerprint of the set of its baskets that are larger than ``TILE_SIZE``.
        """
        weight = col("weight")
        sort_key = struct("size", "basket")
        hashes = {"low": xxhash64("basket"), "high": xxhash64(sort_key)}
        fingerprint = {
            name: bit_xor(when(col("size") > TILE_SIZE, basket_hash))
            for name, basket_hash in hashes.items()
        }
        item_stats = self.members.groupBy("item").agg(
            F.sum(weight).alias("n_lists"),
            F.sum(weight * (col("size") - 1)).alias("strength"),
            F.max(sort_key).alias("longest"),
            F.max(when(weight == 1, sort_key)).alias("longest_single"),
            struct_of(**fingerprint).alias("wide_set"),
        )
        return materialise_with_stats(
            item_stats, n_alone=count_if(col("strength") == 0)
        )

    def shared(self) -> DataFrame:
        """Return the members of baskets that contain more than one item."""
        return self.members.filter(col("size") > 1)


def recurring_pairs(baskets: Baskets) -> DataFrame:
    """Return all pairs (item_a < item_b) that co-occur in at least two lists, with exact ``n_both``, ``n_a`` and ``n_b``.

    A pair that shares two lists shares one that is neither item's longest. Candidate generation can
    therefore skip each item's longest basket of weight 1 (prefix filtering), which is checked afterwards
    for the candidates only. As a result, a single very large list generates no candidates.
    """
    members = join_dimension(
        baskets.shared(),
        baskets.items.select("item", "n_lists", "longest_single"),
        ["item"],
    )
    a, b = col("a"), col("b")
    # Only the shorter of the two skipped lists can contain both items.
    skipped = least(a.longest_single, b.longest_single)
    return (
        _generate_candidate_pairs(
            members.filter(~equal_null("basket", "longest_single.basket")),
            "item",
            "n_lists",
            "longest_single",
        )
        .withColumns(
            {
                "basket": skipped.basket,
                "item": when(a.longest_single == skipped, b.item).otherwise(a.item),
            }
        )
        .join(baskets.members.hint("merge"), ["basket", "item"], "left")
        .select(
            a.item, b.item, col("n_seen") + zeroifnull("weight"), a.n_lists, b.n_lists
        )
        .toDF("item_a", "item_b", "n_both", "n_a", "n_b")
        .filter(col("n_both") >= 2)
    )


def find_similar_items(baskets: Baskets, threshold: float, min_lists: int) -> DataFrame:
    """Return all pairs (item_a < item_b) whose sets of lists have an exact Jaccard ``similarity`` of at least ``threshold``.

    A matching pair shares at least that fraction of each item's lists. Candidate generation can therefore skip an
    item's longest lists without missing a match, as long as they make up a smaller fraction (the prefix filter of
    Chaudhuri, Ganti and Kaushik, 2006). Skipped lists are checked only for candidates that can still reach the threshold.
    """
    members = join_dimension(
        baskets.shared(), _compute_size_limits(baskets, threshold, min_lists), ["item"]
    )
    in_prefix = col("size") <= col("size_limit")
    a = col("a")
    b = col("b")

    def compute_jaccard(n_both: Column) -> Column:
        return n_both / (a.n_lists + b.n_lists - n_both)

    # Item a has the lower size limit, so any shared list not yet counted is one of its skipped lists.
    candidates = _generate_candidate_pairs(
        members.filter(in_prefix), "size_limit", "item", "n_lists", "n_longer"
    )
    # Overlap is bounded by the rarer item's list count, which prunes pairs with very different frequencies.
    viable_pairs = candidates.filter(
        compute_jaccard(least(col("n_seen") + a.n_longer, a.n_lists, b.n_lists))
        >= threshold
    )
    # Salt the join so that each item's skipped lists are split into buckets of roughly TILE_SIZE.
    salt = pmod(xxhash64("basket"), floor(col("n_longer") / TILE_SIZE) + 1).alias(
        "part"
    )
    return (
        viable_pairs.withColumns(
            {
                "item": a.item,
                "part": explode(sequence(lit(0), floor(a.n_longer / TILE_SIZE))),
            }
        )
        .join(
            members.filter(~in_prefix).select("item", salt, "basket").hint("merge"),
            ["item", "part"],
            "left",
        )
        .withColumn("item", b.item)
        .join(baskets.members.hint("merge"), ["basket", "item"], "left")
        .groupBy("a", "b", "n_seen")
        .agg(
            compute_jaccard(col("n_seen") + zeroifnull(F.sum("weight"))).alias(
                "similarity"
            )
        )
        .filter(col("similarity") >= threshold)
        .select(
            least(a.item, b.item).alias("item_a"),
            greatest(a.item, b.item).alias("item_b"),
            "similarity",
        )
    )


def count_neighbours(baskets: Baskets) -> DataFrame:
    """Return the exact number of distinct items that co-occur with each item.

    An item's longest basket contributes its size without being exploded. Additional neighbours from baskets larger
    than ``TILE_SIZE`` are enumerated once per ``wide_set``; only those from smaller baskets are enumerated per item.
    """
    owner = when(col("size") <= TILE_SIZE, col("item"))
    probe_key = struct_of(
        wide_set=col("wide_set"), basket=col("longest.basket"), owner=owner
    )
    probed_baskets = (
        join_dimension(
            baskets.shared(),
            baskets.items.select("item", "longest", "wide_set"),
            ["item"],
        )
        .withColumn("asker", when(col("basket") != col("longest.basket"), probe_key))
        .groupBy("basket")
        .agg(collect_set("asker").alias("askers"), collect_list("item").alias("items"))
        .filter(size("askers") > 0)
    )
    extra_neighbours = checkpoint(
        _cross_join_arrays(probed_baskets, "askers", "items", keep="basket")
        .select("a.*", col("b").alias("item"))
        .distinct()
        .join(baskets.members.hint("merge"), ["basket", "item"], "left_anti")
    )
    wide_neighbours = extra_neighbours.filter(isnull("owner"))
    narrow_neighbours = extra_neighbours.dropna(subset="owner").join(
        wide_neighbours.hint("merge"), ["wide_set", "item"], "left_anti"
    )
    wide_counts = materialise_with_stats(
        wide_neighbours.groupBy("wide_set").agg(count("*").alias("n_wide"))
    )
    narrow_counts = narrow_neighbours.groupBy(col("owner").alias("item")).agg(
        count("*").alias("n_narrow")
    )
    n_neighbours = (
        col("longest.size") - 1 + zeroifnull("n_wide") + zeroifnull("n_narrow")
    )
    return (
        join_dimension(baskets.items.rows, wide_counts, ["wide_set"], "left")
        .join(narrow_counts, "item", "left")
        .select("item", n_neighbours.alias("n_neighbours"))
    )


def page_rank(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank as (item, centrality), weighting each edge by the number of lists its items share.

    Each item sends the same contribution to each of its baskets and receives those of the other members, so
    an iteration is linear in the number of memberships. Isolated items (dangling nodes) redistribute their rank
    across all items. Each has only the base rank, ``floor``, so their total contribution follows from their count.
    """
    n_items = max(baskets.items.n_rows, 1)
    n_isolated = baskets.items.totals["n_alone"]
    can_broadcast = fits_broadcast(baskets.items)
    # Unless ranks are broadcast, mitigate skew by giving a frequent item one salt per partition it would fill.
    lists_per_partition = max(baskets.n_lists, 1) / get_shuffle_partitions(
        baskets.members
    )
    n_salts = (
        lit(1)
        if can_broadcast
        else ceil(col("n_lists") / lists_per_partition).cast("int")
    )
    items = baskets.items.select("item", "strength", n_salts.alias("n_salts"))
    members = checkpoint(
        join_dimension(baskets.members, items, ["item"])
        .filter((col("size") > 1) | (col("strength") == 0))
        .withColumn("salt", pmod(F.hash("basket"), "n_salts") + 1)
    ).repartition(*(["basket"] if can_broadcast else ["item", "salt"]))

    salts = explode(sequence(lit(1), "n_salts")).alias("salt")
    contribution = try_divide("centrality", "strength")
    incoming_rank = col("weight") * (
        F.sum(contribution).over(Window.partitionBy("basket")) - contribution
    )
    base_rank = (1 - damping + damping * n_isolated * F.max("floor")) / n_items
    rank_updates = alias_columns(
        {
            "floor": base_rank,
            "centrality": base_rank + damping * zeroifnull(F.sum("drawn")),
        }
    )

    ranks = items.rows.withColumns(
        dict.fromkeys(("floor", "centrality"), lit(1 / n_items))
    )
    for iteration in range(1, iterations + 1):
        salted_ranks = ranks.select("item", salts, "floor", "centrality").hint(
            "broadcast" if can_broadcast else "merge"
        )
        contributions = members.join(salted_ranks, ["item", "salt"]).withColumn(
            "drawn", incoming_rank
        )
        ranks = contributions.groupBy("item", "n_salts").agg(*rank_updates)
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            ranks = checkpoint(ranks)
    return ranks.select("item", "centrality")


def _compute_size_limits(
    baskets: Baskets, threshold: float, min_lists: int
) -> MaterialisedFrame:
    """Compute the prefix filter's ``size_limit`` for each item in at least ``min_lists`` lists.

    The limit is the smallest size exceeded by less than a ``threshold`` fraction of the item's lists.
    ``n_longer`` counts the lists that exceed it.
    """
    item_window = Window.partitionBy("item")
    n_lists = col("n_lists")
    n_longer = col("n_longer")
    return materialise_with_stats(
        baskets.members.groupBy("item", "size")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("n_lists", F.sum("weight").over(item_window))
        .withColumn(
            "n_longer", n_lists - F.sum("weight").over(item_window.orderBy("size"))
        )
        .filter((n_lists >= min_lists) & (n_longer / n_lists < threshold))
        .groupBy("item", "n_lists")
        .agg(F.min("size").alias("size_limit"), F.max(n_longer).alias("n_longer"))
    )


def _generate_candidate_pairs(prefix_members: DataFrame, *fields: str) -> DataFrame:
    """Pair members that share a basket, as structs ``a`` < ``b`` of the given fields; ``n_seen`` counts their shared lists."""
    prefixes = prefix_members.groupBy("basket", "weight").agg(
        collect_list(struct(*fields)).alias("items")
    )
    return (
        _cross_join_arrays(
            prefixes.filter(size("items") > 1), "items", "items", keep="weight"
        )
        .filter(col("a") < col("b"))
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("n_seen"))
    )


def _cross_join_arrays(
    df: DataFrame, left_col: str, right_col: str, keep: str
) -> DataFrame:
    """Pair each element ``a`` of a row's left array with each element ``b`` of its right array. Neither may be empty.

    The arrays are sorted first so that tiling and partitioning are deterministic across task retries.
    """

    def explode_tiles(array_col: str) -> Column:
        starts = sequence(lit(1), size(array_col), lit(TILE_SIZE))
        return explode(
            transform(starts, lambda start: F.slice(array_col, start, TILE_SIZE))
        )

    return (
        df.withColumns({name: sort_array(name) for name in (left_col, right_col)})
        .select(keep, right_col, explode_tiles(left_col).alias("left_tile"))
        .select(keep, "left_tile", explode_tiles(right_col).alias("right_tile"))
        .repartition(get_shuffle_partitions(df), "left_tile", "right_tile")
        .select(keep, explode("left_tile").alias("a"), "right_tile")
        .select(keep, "a", explode("right_tile").alias("b"))
    )
