from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import duckdb
import pytest

from shelfrank.llm import jaccard, queries, queries_sql, shingles
from shelfrank.llm.components import connected_components
from shelfrank.sources.tables import read_table, create_local_dataframe
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import rows, settings


def shingle_set(text, n):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_similar_pairs(sets, threshold):
    pairs = combinations([doc_id for doc_id in sets if sets[doc_id]], 2)
    return [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    ]


def reference_connected_components(ids, edges):
    components = {doc_id: {doc_id} for doc_id in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {doc_id: min(members) for doc_id, members in components.items()}


def apply_random_edits(rng, text):
    words = text.split()
    position = rng.randrange(len(words) + 1)
    words[position : position + rng.randint(0, 1)] = [
        random_text(rng, 1, 30)
    ] * rng.randint(0, 2)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Generate near-duplicate clusters through successive edits, so that many pairs fall close to any threshold."""
    rng, corpus = Random(0), []
    for length in (3, 12, 30, 60, 60, 120, 400):
        cluster = [random_text(rng, length)]
        for _ in range(45):
            cluster.append(apply_random_edits(rng, rng.choice(cluster)))
        corpus += cluster
    long_text = random_text(rng, 60_000)
    corpus += [
        None,
        None,
        "",
        " \n",
        "One\tTWO",
        "one two",
        "É x",
        "é x",
        "a\xa0b",
        "a b",
        long_text,
        long_text + " more",
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "words, threshold, hot_documents, tile_entries",
    [(4, 0.85, 500, 4096), (5, 0.8, 3, 2), (1, 0.95, 500, 3)],
)
def test_similarity_groups_match_brute_force(
    spark, texts, monkeypatch, words, threshold, hot_documents, tile_entries
):
    monkeypatch.setattr(shingles, "HOT_DOCUMENTS", hot_documents)
    monkeypatch.setattr(jaccard, "TILE_ENTRIES", tile_entries)
    sets = {doc_id: shingle_set(text, words) for doc_id, text in enumerate(texts)}
    component_ids = reference_connected_components(
        sets, brute_force_similar_pairs(sets, threshold)
    )
    actual = jaccard.similarity_groups(
        with_clashing_columns(documents(spark, texts)), words, threshold
    )
    assert rows(actual) == [
        (doc_id, len(doc_shingles), component_ids[doc_id])
        for doc_id, doc_shingles in sets.items()
    ]


@pytest.mark.parametrize("tile_entries", [4096, 3])
def test_jaccard_join_returns_each_edge_between_distinct_sets_once(
    spark, texts, monkeypatch, tile_entries
):
    monkeypatch.setattr(jaccard, "TILE_ENTRIES", tile_entries)
    sets = {doc_id: shingle_set(text, 3) for doc_id, text in enumerate(texts)}
    representatives = {
        doc_id: (
            min(n for n in sets if sets[n] == doc_shingles) if doc_shingles else doc_id
        )
        for doc_id, doc_shingles in sets.items()
    }
    edges, members = jaccard.jaccard_join(documents(spark, texts), 3, 0.75)
    assert rows(members, "doc_id", "representative") == list(representatives.items())
    expected = brute_force_similar_pairs(
        {doc_id: sets[doc_id] for doc_id in sorted(set(representatives.values()))}, 0.75
    )
    assert rows(edges, "first", "second", "overlap") == [
        (a, b, len(sets[a] & sets[b])) for a, b in expected
    ]
    assert (0.75,) in rows(edges, "similarity")


@pytest.mark.parametrize("excerpts", [0, 200])
def test_large_near_duplicate_cluster_avoids_all_pairs_verification(
    spark, monkeypatch, excerpts
):
    base_text = random_text(Random(1), 200)
    checked_pairs = []
    original_verified = jaccard._verified

    def spy_verified(pairs, *args):
        checked_pairs.extend(rows(pairs))
        return original_verified(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", spy_verified)
    texts = [f"{base_text} {n}" for n in range(1500)] + [f"{base_text} 0"] * 1500
    # The excerpts cover every shingle once, so each becomes its shingle's first hub but matches no document.
    texts += [
        " ".join(base_text.split()[start : start + 5]) for start in range(excerpts)
    ]
    groups = jaccard.similarity_groups(documents(spark, texts))
    assert rows(groups.filter("component_id = 0"), "doc_id") == [
        (doc_id,) for doc_id in range(3000)
    ]
    assert len(set(checked_pairs)) == len(checked_pairs) <= 3000


def test_salted_join_splits_hot_shingles_without_losing_pairs(spark, monkeypatch):
    def create_entries(side, counts):
        records = [
            (shingle, {"doc_id": n})
            for shingle, count in counts.items()
            for n in range(count)
        ]
        return create_local_dataframe(
            spark, records, f"shingle long, {side} struct<doc_id: long>"
        )

    monkeypatch.setattr(jaccard, "TILE_ENTRIES", 20)
    left_counts = {1: 200, 2: 3, 3: 100, 4: 2, 5: 50}
    right_counts = {1: 150, 2: 90, 3: 1, 4: 2, 6: 50}
    pairs = jaccard._salted_shingle_join(
        create_entries("one", left_counts), create_entries("other", right_counts)
    )
    expected = [
        (n, left_id, right_id)
        for n in left_counts
        for left_id in range(left_counts[n])
        for right_id in range(right_counts.get(n, 0))
    ]
    assert rows(pairs, "shingle", "one.doc_id", "other.doc_id") == expected
    assert max(
        rows(pairs.groupBy("shingle", "one_strip", "other_strip").count(), "count")
    ) < (40 * 40,)


def test_connected_components_merges_long_paths_across_partitions(spark):
    nodes = Random(2).sample(range(-500, 500), 600)
    edges = [*pairwise(nodes[:400]), *((nodes[400], node) for node in nodes[400:])]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = connected_components(
            create_local_dataframe(spark, edges, "a long, b long").repartition(8)
        )
    roots = reference_connected_components(nodes, edges)
    assert rows(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_handles_empty_input_and_duplicate_or_null_ids(spark):
    docs = with_clashing_columns(
        documents(
            spark, [(7, "a b"), (7, "a b"), (None, "a b"), (9, "A B"), (1, ""), (2, "")]
        )
    )
    assert rows(jaccard.drop_near_duplicates(docs)) == rows(
        docs.filter("doc_id < 9").distinct()
    )
    assert rows(jaccard.similarity_groups(docs.limit(0))) == []


def test_jaccard_components_matches_sql_reference(spark, data_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", read_table(spark, data_dir, "documents").toArrow()
        )
        expected = sorted(connection.execute(queries_sql.JACCARD_COMPONENTS).fetchall())
    assert rows(queries.jaccard_components(spark, data_dir)) == expected
