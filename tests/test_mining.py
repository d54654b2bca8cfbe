"""Tests for co-occurrence, similarity and graph algorithms against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest

from ordermart.mining import queries
from ordermart.mining.baskets import build_order_baskets, find_product_communities
from ordermart.mining.duplicates import find_duplicate_listings
from ordermart.operators.cooccurrence import (
    find_frequent_itemsets,
    frequent_pairs,
    build_baskets,
    build_pair_blocks,
)
from ordermart.operators.graphs import connected_components, page_rank
from ordermart.operators.similarity import find_similar_pairs
from tests.builders import create_dataframe, line, order
from tests.comparison import run_duckdb_query, assert_rows_equal, rows_of
from tests.watching import watched_writes


def group_by_label(assignments) -> set[frozenset]:
    return {
        frozenset(member for member, label in assignments if label == group_label)
        for _, group_label in assignments
    }


def find_jaccard_pairs(token_sets: dict[str, set], threshold: float) -> list[tuple]:
    scored_pairs = [
        (a, b, len(token_sets[a] & token_sets[b]) / len(token_sets[a] | token_sets[b]))
        for a, b in combinations(sorted(token_sets), 2)
    ]
    return [pair for pair in scored_pairs if pair[2] >= threshold]


def extract_name_trigrams(products) -> dict[str, set]:
    normalized_names = {
        key: " ".join(name.lower().split()) for key, name in products if key and name
    }
    return {
        key: {name[i : i + 3] for i in range(len(name) - 2)}
        for key, name in normalized_names.items()
        if len(name) > 2
    }


@pytest.fixture(scope="module")
def contents() -> dict[int, list[str]]:
    """Return baskets above and below the size threshold set in ``baskets``, including one with every item."""
    rng = random.Random(4)
    sizes = [12, 9, 8, 7, 7, 6, 6, 5, *(rng.randint(1, 4) for _ in range(25))]
    return {
        basket: sorted(rng.sample("abcdefghijkl", size))
        for basket, size in enumerate(sizes)
    }


@pytest.fixture(scope="module")
def baskets(spark, contents):
    rows = [(basket, item) for basket, items in contents.items() for item in items]
    return build_baskets(
        create_dataframe(
            spark,
            "basket int, item string",
            rows + rows[::7] + [(None, "a"), (0, None)],
        ),
        None,
        4,
    )


def frequent_subsets(contents, sizes, min_baskets):
    counts = Counter(
        itemset
        for items in contents.values()
        for size in sizes
        for itemset in combinations(items, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_baskets}


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_are_exact_for_baskets_of_any_size(
    baskets, contents, min_baskets
):
    expected = [
        (*pair, count)
        for pair, count in frequent_subsets(contents, [2], min_baskets).items()
    ]
    assert_rows_equal(frequent_pairs(baskets, min_baskets), expected)


def test_frequent_itemsets_are_exact_for_baskets_of_any_size(baskets, contents):
    expected = frequent_subsets(contents, range(2, 13), 4)
    assert max(map(len, expected)) >= 4
    assert_rows_equal(
        find_frequent_itemsets(baskets, 4),
        [(list(items), count) for items, count in expected.items()],
    )


@pytest.mark.parametrize("crowded_bucket", [64, 1])
def test_similar_pairs_are_found_in_small_and_oversized_buckets(spark, crowded_bucket):
    rng = random.Random(5)
    vocabularies = [[f"{cluster}-{n}" for n in range(20)] for cluster in range(6)]
    token_sets = {
        f"r{n:02}": set(rng.sample(rng.choice(vocabularies), rng.randint(15, 20)))
        for n in range(60)
    }
    records_df = create_dataframe(
        spark,
        "id string, tokens array<string>",
        [(key, sorted(tokens)) for key, tokens in token_sets.items()],
    )
    assert_rows_equal(
        find_similar_pairs(
            records_df, 0.8, miss_rate=1e-6, crowded_bucket=crowded_bucket
        ),
        find_jaccard_pairs(token_sets, 0.8),
    )


def test_duplicate_listings_ignore_case_and_whitespace_and_skip_short_names(spark):
    names = [
        "Amber  Desk\tLamp 😀",
        " amber desk lamp 😀",
        "Amber Desk Lamp 😀s",
        "Kettle",
        "ab",
        "ab",
        "",
        None,
    ]
    products = [(f"p{n}", name) for n, name in enumerate(names)] + [(None, "Kettle")]
    duplicates_df = find_duplicate_listings(
        create_dataframe(spark, "product_id string, product_name string", products)
    )
    assert_rows_equal(
        duplicates_df, find_jaccard_pairs(extract_name_trigrams(products), 0.8)
    )


def test_similar_product_names_match_brute_force(spark, medium_dir):
    expected = find_jaccard_pairs(
        extract_name_trigrams(
            run_duckdb_query(
                medium_dir, "SELECT product_id, product_name FROM clean_products"
            )
        ),
        0.8,
    )
    assert expected
    assert_rows_equal(queries.similar_product_names(spark, medium_dir), expected)


def test_connected_components_handles_long_paths_and_large_star_graphs(spark):
    path_edges = [(node, node + 1) for node in range(100)]
    star_edges = [(1_000, leaf) for leaf in range(1_001, 1_200)]
    edges_df = create_dataframe(
        spark,
        "source int, target int",
        path_edges + star_edges + [(501, 500), (500, 501), (600, 600), (None, 1)],
    )
    expected = {
        frozenset(range(101)),
        frozenset(range(1_000, 1_200)),
        frozenset({500, 501}),
    }
    assert group_by_label(rows_of(connected_components(edges_df))) == expected


def test_page_rank_matches_reference_implementation(spark):
    edges = [("a", "b", 3), ("a", "c", 1), ("a", "d", 4), ("c", "d", 2), ("e", "f", 5)]
    directed_edges = edges + [
        (target, source, weight) for source, target, weight in edges
    ]
    weighted_degrees = {
        node: sum(weight for source, _, weight in directed_edges if source == node)
        for node in "abcdef"
    }
    scores = dict.fromkeys(weighted_degrees, 1 / 6)
    for _ in range(6):
        contributions = [
            (target, scores[source] * weight / weighted_degrees[source])
            for source, target, weight in directed_edges
        ]
        scores = {
            node: 0.15 / 6
            + 0.85
            * sum(
                contribution for target, contribution in contributions if target == node
            )
            for node in scores
        }
    ranks_df = page_rank(
        create_dataframe(spark, "source string, target string, weight int", edges),
        iterations=6,
    )
    assert_rows_equal(ranks_df.select("node", "score"), scores.items())


def test_planted_communities_are_recovered_despite_hub_product(spark):
    rng = random.Random(6)
    product_groups = [[f"{prefix}{n}" for n in range(5)] for prefix in "abcdefgh"]
    transactions = [
        [*rng.sample(product_groups[n % 8], 3), *(["hit"] if n % 3 == 0 else [])]
        for n in range(240)
    ] + [["alone"]]
    orders_df = create_dataframe(
        spark, "raw_orders", [order(f"o{n}") for n in range(len(transactions))]
    )
    lines = [
        line(None, f"o{n}", product=product)
        for n, products in enumerate(transactions)
        for product in [*products, None]
    ]
    community_rows = rows_of(
        find_product_communities(
            build_order_baskets(
                orders_df, create_dataframe(spark, "raw_order_items", lines)
            )
        )
    )

    assert sorted(product for product, *_ in community_rows) == sorted(
        {product for products in transactions for product in products}
    )
    assignments = [
        (product, community)
        for product, community, *_ in community_rows
        if product != "hit"
    ]
    assert group_by_label(assignments) == {
        *map(frozenset, product_groups),
        frozenset({"alone"}),
    }


@pytest.mark.parametrize("large_basket", [1, 12, 64])
def test_pair_blocks_preserve_support_for_any_basket_size_threshold(
    spark, large_basket
):
    rng = random.Random(9)
    transactions = [
        *(rng.sample(range(40), size) for size in [5] * 40 + [12] * 3),
        range(30),
        range(10, 40),
        range(5, 25),
    ]
    basket_items_df = create_dataframe(
        spark,
        "basket int, item int",
        [(n, item) for n, items in enumerate(transactions) for item in items],
    )
    pairs, item_groups, blocks = map(
        rows_of,
        build_pair_blocks(build_baskets(basket_items_df, large_basket=large_basket), 2),
    )

    block_support = {
        (group_a, group_b): support for group_a, group_b, support in blocks
    }
    actual_counts = Counter(
        {
            (a, b): block_support.get((x, y), 0)
            for (a, x), (b, y) in combinations(sorted(item_groups), 2)
        }
    )
    actual_counts += Counter(
        {
            (a, b): support - support_in_block
            for a, b, support, support_in_block in pairs
        }
    )
    expected_counts = Counter(
        pair for items in transactions for pair in combinations(sorted(items), 2)
    )
    assert actual_counts == {
        pair: support for pair, support in expected_counts.items() if support >= 2
    }


@pytest.mark.parametrize("large_basket", [1, 64])
def test_products_cooccurring_only_in_large_baskets_form_communities(
    spark, large_basket
):
    # Each product pair appears in two baskets, each with 40 other products that are sold only once.
    transactions = [
        [-1 - n // 2, -101 - n // 2, *range(40 * n, 40 * n + 40)] for n in range(12)
    ]
    basket_items_df = create_dataframe(
        spark,
        "basket int, item int",
        [(n, item) for n, items in enumerate(transactions) for item in items],
    )
    communities_df = find_product_communities(
        build_baskets(basket_items_df, large_basket=large_basket)
    ).select("product_id", "community_id")
    assert group_by_label(rows_of(communities_df)) == {
        frozenset(transactions[n] + transactions[n + 1]) for n in range(0, 12, 2)
    }


def test_two_large_baskets_form_one_community_without_materializing_pairs(spark):
    large_baskets_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item"
    )
    singleton_baskets_df = spark.range(2, 12).selectExpr("id AS basket", "-id AS item")
    sizes_df = (
        find_product_communities(
            build_baskets(large_baskets_df.union(singleton_baskets_df))
        )
        .groupBy("community_size")
        .count()
    )
    assert_rows_equal(sizes_df, [(100_000, 100_000), (1, 10)])


def test_community_detection_uses_numeric_node_ids_and_returns_product_ids(spark):
    rows = [(f"o{n}", f"{prefix}{n // 2}") for n in range(8) for prefix in "ab"]
    baskets = build_baskets(create_dataframe(spark, "basket string, item string", rows))
    with watched_writes(spark) as writes:
        assert_rows_equal(
            find_product_communities(baskets),
            [(f"{prefix}{n}", f"a{n}", 2, 2) for n in range(4) for prefix in "ab"],
        )
    assert {write.types["source"] for write in writes if "source" in write.types} == {
        "bigint"
    }


def test_each_sold_product_has_one_community_labeled_by_member_id(spark, awkward_dir):
    community_rows = rows_of(queries.product_communities(spark, awkward_dir))
    expected_order_counts = run_duckdb_query(
        awkward_dir, "SELECT product_id, count(*) FROM basket_items GROUP BY ALL"
    )
    assert sorted(
        (product, num_orders) for product, *_, num_orders in community_rows
    ) == sorted(expected_order_counts)

    community_by_product = {
        product: community for product, community, *_ in community_rows
    }
    assert all(
        community_by_product[community] == community
        for community in community_by_product.values()
    )
    assert {community: size for _, community, size, _ in community_rows} == Counter(
        community_by_product.values()
    )
