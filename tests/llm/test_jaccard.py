"""Tests for the Jaccard join and connected components against a brute-force pairwise reference."""

import random
from itertools import combinations

import pytest

from holdfast.llm import linking, queries
from holdfast.llm.components import connected_components
from holdfast.llm.jaccard import JaccardJoin
from holdfast.sources.small import create_small_table
from tests.llm import texts
from tests.llm.texts import (
    collect_by_id,
    documents,
    replace_random_words,
    reference_components,
    random_text,
)


def brute_force_components(rows, width, percent):
    shingles = {
        doc_id: texts.reference_shingles(texts.plain_words(text), width)
        for doc_id, text in rows
        if doc_id is not None
    }
    edges = {
        (a, b): overlap
        for a, b in combinations(sorted(shingles), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap >= percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    }
    components = reference_components(shingles, edges)
    return {
        doc_id: (len(shingles[doc_id]), components[doc_id]) for doc_id in shingles
    }, edges


def summarize_components(components):
    return {
        doc_id: (row["n_shingles"], row["component_id"])
        for doc_id, row in components.items()
    }


def make_near_duplicate_corpus():
    """Build near-duplicates around the threshold, a chain, subsets and tiny-vocabulary texts."""
    rng = random.Random(0)
    passage = random_text(1, 40)
    corpus = [
        replace_random_words(random_text(2 + seed % 4, 120), seed, seed % 5)
        for seed in range(80)
    ]
    chain_words = random_text(10, 400).split()
    corpus += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    corpus += [" ".join(chain_words[:size]) for size in range(1, 40)]
    corpus += [f"{passage} {random_text(100 + size, size)}" for size in range(30)]
    corpus += [" ".join(rng.choices("ab", k=rng.randint(5, 40))) for _ in range(120)]
    corpus += [passage.upper(), passage.replace(" ", "\n\t"), "one", ""]
    corpus += [replace_random_words(texts.LONG_TEXT, 1, 9)]
    rng.shuffle(corpus)
    return [*enumerate(corpus, 100), *texts.EDGE_CASE_ROWS]


@pytest.mark.parametrize("width, percent, fragments", [(4, 85, 8), (2, 50, 3)])
def test_components_and_edges_match_brute_force(
    spark, many_partitions, monkeypatch, width, percent, fragments
):
    monkeypatch.setattr(linking, "TILE_SIDE", 5)
    rows = make_near_duplicate_corpus()
    expected, edges = brute_force_components(rows, width, percent)
    join = JaccardJoin(documents(spark, rows), width, percent, fragments)
    actual = collect_by_id(join.components())
    assert summarize_components(actual) == expected

    representatives = {row["representative"] for row in actual.values()}
    expected_edges = {
        pair: overlap for pair, overlap in edges.items() if set(pair) <= representatives
    }
    assert {
        (row.left, row.right): row.overlap for row in join.links().collect()
    } == expected_edges


def test_query_matches_brute_force(spark, small_folder):
    rows = (
        queries.read(spark, small_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = collect_by_id(queries.jaccard_components(spark, small_folder))
    assert summarize_components(actual) == brute_force_components(rows, 4, 85)[0]


def test_large_cluster_needs_linear_comparisons_and_threshold_is_inclusive(
    spark, monkeypatch
):
    pair_counts = []
    original_both_sides = linking.both_sides

    def spy_both_sides(pairs, *args):
        pair_counts.append(pairs.count())
        return original_both_sides(pairs, *args)

    monkeypatch.setattr(linking, "both_sides", spy_both_sides)
    rows = [
        (seed, replace_random_words(random_text(0, 200), seed, 1))
        for seed in range(600)
    ]
    # Sharing 17 of 20 shingles meets the 85% threshold exactly; 16 of 19 falls below it.
    rows += [
        (700, random_text(1, 23)),
        (701, random_text(1, 20)),
        (800, random_text(2, 22)),
        (801, random_text(2, 19)),
    ]
    actual = collect_by_id(JaccardJoin(documents(spark, rows), 4, 85).components())
    assert {actual[seed]["component_id"] for seed in range(600)} == {0}
    assert (actual[701]["component_id"], actual[801]["component_id"]) == (700, 801)
    assert sum(pair_counts) < 5 * len(rows)


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []


def test_finds_path_and_star_components_across_partitions_and_batches(
    spark, many_partitions, small_batches
):
    nodes = random.Random(1).sample(range(-500, 500), 260)
    edges = [
        *zip(nodes[:100], nodes[1:100]),
        *((nodes[100], leaf) for leaf in nodes[100:200]),
    ]
    edges += [*zip(nodes[200::2], nodes[201::2]), *edges[:5]]
    edges_df = create_small_table(spark, edges, "left long, right long").repartition(5)
    expected = {
        node: root
        for node, root in reference_components(nodes, edges).items()
        if node != root
    }
    actual = connected_components(edges_df, edges_in_memory=16)
    assert sorted(actual.collect()) == sorted(expected.items())
