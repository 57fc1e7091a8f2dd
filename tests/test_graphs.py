"""Test connected components, PageRank, alias clusters and frequent itemsets against brute-force references."""

import re
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from flawmill.analytics import exposure, products, vendors
from flawmill.operators.baskets import Baskets, count_neighbours, find_similar_items
from flawmill.operators.graph import resolve_pointer_chains, with_connected_components
from flawmill.plain_sql import render_sql
from flawmill.session import overridden
from flawmill.sources.tables import read_table
from tests.brute_force.documents import normalize_name
from tests.support import assert_same_rows


def current(data):
    return data.query(render_sql("current_records"))


def merge_overlapping_groups(groups):
    """Merge overlapping groups and map each member to its merged set."""
    components = {}
    for group in groups:
        merged = set(group).union(*(components.get(member, ()) for member in group))
        components |= dict.fromkeys(merged, merged)
    return components


def families(data):
    groups = merge_overlapping_groups(row["product_keys"] for row in current(data))
    return [
        {"product_key": key, "family": min(family), "family_size": len(family)}
        for key, family in groups.items()
    ]


def ranks(data):
    weights = {key: Counter() for row in current(data) for key in row["product_keys"]}
    for row in current(data):
        for a, b in permutations(row["product_keys"], 2):
            weights[a][b] += 1
    scores = {key: 1 / len(weights) for key in weights}
    for _ in range(20):
        contributions, dangling_mass = defaultdict(float), sum(
            scores[key] for key in weights if not weights[key]
        )
        for key, neighbours in weights.items():
            score_per_weight = scores[key] / max(neighbours.total(), 1)
            for neighbour, weight in neighbours.items():
                contributions[neighbour] += score_per_weight * weight
        scores = {
            key: (0.15 + 0.85 * dangling_mass) / len(weights)
            + 0.85 * contributions[key]
            for key in weights
        }
    return [
        {"product_key": key, "n_neighbours": len(weights[key]), "centrality": score}
        for key, score in scores.items()
    ]


def aliases(data):
    def is_fuzzy_match(a, b):
        a, b = sorted((a, b), key=len)
        one_edit_matches = (
            a[:i] + a[i + (len(a) == len(b)) :] == b[:i] + b[i + 1 :]
            for i in range(len(b))
        )
        return a == b or (len(a) >= 8 and any(one_edit_matches))

    counts = Counter(
        row["impacted_vendor"] for row in current(data) if row["vendor_key"]
    )
    stems = {
        spelling: re.sub("[ ,.-]", "", normalize_name(spelling).removesuffix(" inc."))
        for spelling in counts
    }
    clusters = merge_overlapping_groups(
        {a, b} for a in stems for b in stems if is_fuzzy_match(stems[a], stems[b])
    )
    return [
        {
            "spelling": spelling,
            "canonical": min(cluster, key=lambda alias: (-counts[alias], alias)),
        }
        | {"n_advisories": counts[spelling], "cluster_size": len(cluster)}
        for spelling, cluster in clusters.items()
    ]


CASES = [
    (products.product_components, families),
    (products.product_rank, ranks),
    (vendors.vendor_alias_clusters, aliases),
]


@pytest.mark.parametrize(("job", "answer"), CASES)
def test_job_matches_reference(spark, data, job, answer):
    assert_same_rows(job(spark, data.folder), answer(data))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("job", "answer"), CASES)
def test_salted_plan_matches_reference(spark, messy, job, answer):
    assert_same_rows(job(spark, messy.folder), answer(messy))


@pytest.mark.parametrize("threshold", [0.05, 0.1, 0.75, 1.0])
def test_similar_products_match_exact_jaccard_similarity(spark, messy, threshold):
    cve_ids = defaultdict(set)
    for row in current(messy):
        for key in row["product_keys"]:
            cve_ids[key].add(row["cve_id"])
    pairs = [
        {
            "product_a": a,
            "product_b": b,
            "similarity": len(cve_ids[a] & cve_ids[b]) / len(cve_ids[a] | cve_ids[b]),
        }
        for a, b in combinations(
            sorted(key for key in cve_ids if len(cve_ids[key]) >= 3), 2
        )
    ]
    result_df = products.find_similar_pairs(
        read_table(spark, messy.folder, "year_records"), threshold
    )
    assert_same_rows(
        result_df, [pair for pair in pairs if pair["similarity"] >= threshold]
    )


def test_similarity_search_avoids_pairing_unrelated_items_in_large_baskets(spark):
    large_df = spark.range(2).selectExpr("sequence(id, 30000) AS items")
    singletons_df = spark.range(3 * 30_002).selectExpr("array(id div 3) AS items")
    frequent_pair_df = spark.range(20).selectExpr("array(7L, 8L) AS items")
    baskets = Baskets.of(large_df.union(singletons_df).union(frequent_pair_df), "items")
    assert find_similar_items(baskets, threshold=0.5, min_lists=3).collect() == [
        (7, 8, 22 / 28)
    ]


def test_count_neighbours_avoids_pair_explosion_in_large_overlapping_baskets(spark):
    large_df = spark.sql(
        "SELECT sequence(0L, 29999L) AS items UNION ALL SELECT sequence(20000L, 44999L)"
    )
    unique_pairs_df = spark.range(45_000).selectExpr("array(id, id + 100000) AS items")
    cross_pairs_df = spark.sql(
        "SELECT array(0L, 44999L) AS items UNION ALL SELECT array(25000L, 44000L)"
    )
    counts_df = count_neighbours(
        Baskets.of(large_df.union(unique_pairs_df).union(cross_pairs_df), "items")
    )
    expected = {
        0: 30_001,
        1: 30_000,
        25_000: 45_000,
        44_000: 25_000,
        44_999: 25_001,
        100_000: 1,
    }
    assert dict(counts_df.filter(counts_df.item.isin(*expected)).collect()) == expected


def test_long_sorted_chains_form_one_component_each(spark):
    nodes = spark.range(2000)
    edges = nodes.filter("id NOT IN (999, 1999)").selectExpr("id AS a", "id + 1 AS b")
    labelled = (
        with_connected_components(nodes, "id", edges)
        .selectExpr("id < 1000", "component")
        .distinct()
        .collect()
    )
    assert len(labelled) == len({row.component for row in labelled}) == 2


def test_pointer_resolution_handles_long_chains_and_cycles(spark):
    chain = [(node, node + 1) for node in range(70)]
    cycles = [
        (100, 100),
        (200, 201),
        (201, 202),
        (202, 200),
        (203, 200),
        (300, 301),
        (301, 300),
    ]
    df = resolve_pointer_chains(
        spark.createDataFrame(chain + cycles, "node int, target int")
    )
    assert set(map(tuple, df.collect())) == {(n, 70, 70 - n) for n, _ in chain} | {
        (n, None, None) for n, _ in cycles
    }


def test_plan_size_estimates_stay_bounded_across_iterations(spark, capsys):
    chain_df = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    with_connected_components(chain_df, "a", chain_df).explain("cost")
    resolve_pointer_chains(chain_df.toDF("node", "target")).explain("cost")
    assert all(
        int(exponent) < 100
        for exponent in re.findall(r"E\+(\d+) B", capsys.readouterr().out)
    )


def test_frequent_itemsets_match_brute_force_counts(spark, data):
    rows = current(data)
    support_counts = Counter()
    kev_counts = Counter()
    for row in rows:
        items = sorted(
            f"{name}={row[name]}"
            for name in exposure.FEATURE_COLUMNS
            if row[name] not in (None, "", "N/A")
        )
        itemsets = [
            "|".join(subset)
            for size in range(1, 10)
            for subset in combinations(items, size)
        ]
        support_counts.update(itemsets)
        kev_counts.update(itemsets * row["cisa_kev"])
    n_kev = sum(row["cisa_kev"] for row in rows)
    expected = [
        {
            "traits": itemset,
            "n_advisories": n,
            "n_kev": kev_counts[itemset],
            "lift": kev_counts[itemset] / n * len(rows) / n_kev if n_kev else None,
        }
        for itemset, n in support_counts.items()
        if 50 * n >= len(rows)
    ]
    assert_same_rows(exposure.exploitation_patterns(spark, data.folder), expected)


def test_similarity_search_avoids_join_explosion_on_hot_key(spark):
    """Joining the hot key's rare neighbours with the baskets it was pruned from would produce 32 million rows."""
    pairs_df = spark.range(12_000).selectExpr("array(-1L, id div 3) AS items")
    triples_df = spark.range(8_000).selectExpr(
        "array(-1L, 100000 + id, 200000 + id) AS items"
    )
    similar_df = find_similar_items(
        Baskets.of(pairs_df.union(triples_df), "items"), threshold=0.5, min_lists=3
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert similar_df.collect() == []

    def get_max_output_rows(node):
        metric = node.metrics().get("numOutputRows")
        children = node.children()
        n_rows = metric.get().value() if metric.isDefined() else 0
        return max(
            [
                n_rows,
                *(
                    get_max_output_rows(children.apply(i))
                    for i in range(children.size())
                ),
            ]
        )

    assert (
        0
        < get_max_output_rows(similar_df._jdf.queryExecution().executedPlan())
        < 100_000
    )
