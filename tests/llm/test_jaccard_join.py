"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedworth.llm import queries, queries_sql
from deedworth.llm.arrays import Ragged
from deedworth.llm.components import connected_components
from deedworth.llm.jaccard_join import JaccardJoin
from deedworth.llm.prefix_tree import BitSets, PrefixTree
from deedworth.sources.local import create_local_df
from tests.compare import assert_same_table, rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_text,
    shingle_set,
    make_words,
)

SETS = st.lists(
    st.sets(st.sampled_from([0, 1, 2, 3, 62, 63, 64, 65, 127])), max_size=12
)


def brute_force_pairs(docs: list[tuple], width: int, threshold_pct: int) -> list[tuple]:
    shingle_sets = [shingle_set(text, width) for _, text in docs]
    neighbors = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a & b and 100 * len(a & b) >= threshold_pct * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    result = []
    for i, (doc_id, _) in enumerate(docs):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[j] for j in frontier)) - visited
        component_id = min(
            (docs[j][0] for j in visited if docs[j][0] is not None), default=None
        )
        result.append((doc_id, len(shingle_sets[i]), component_id, len(neighbors[i])))
    return result


def make_near_duplicate_rows() -> list[tuple]:
    """Build near-duplicates above, below and exactly at the threshold, a chain, exact duplicates, and boilerplate."""
    rng = random.Random(0)
    base_words = make_words(3, 120)
    chain_words = make_words(4, 300)
    texts = [
        " ".join(
            f"x{rng.random()}" if rng.random() < 0.012 else word for word in base_words
        )
        for _ in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 50, 10)]
    texts += [
        make_text(5, 104),
        make_text(5, 84),
        make_text(6, 104),
        make_text(6, 83),
        make_text(7, 9),
        make_text(7, 8),
    ]
    texts += [
        make_text(8),
        make_text(8).upper(),
        make_text(8).replace(" ", "\n\t"),
        "one",
        "É",
        "é",
        "",
        " ",
    ]
    texts += [
        f"{make_text(9, 80)} {make_text(100 + suffix_len, suffix_len)}"
        for suffix_len in range(0, 40, 2)
    ]
    rng.shuffle(texts)
    return [*EDGE_CASE_ROWS, *enumerate(texts, start=100)]


@settings(deadline=None)
@given(SETS, SETS, st.integers(1, 100))
def test_prefix_tree_join_matches_brute_force(indexed_sets, probe_sets, threshold_pct):
    """Each set also has one unique element that counts toward its size but is not stored."""
    indexed, probes = (
        Ragged.from_arrow(pa.array(map(sorted, sets), pa.list_(pa.int64())))
        for sets in (indexed_sets, probe_sets)
    )
    actual = PrefixTree(indexed, indexed.lengths + 1).join(
        BitSets(probes, 128), probes.lengths + 1, threshold_pct
    )
    assert sorted((row, probe) for row, matches in actual for probe in matches) == [
        (row, probe)
        for row, a in enumerate(indexed_sets)
        for probe, b in enumerate(probe_sets)
        if 100 * len(a & b) >= threshold_pct * (len(a | b) + 2)
    ]


def test_links_and_components_with_tiled_blocks(spark):
    actual = JaccardJoin(tile_shingles=4_000).link(
        documents(spark, make_near_duplicate_rows())
    )
    assert rows(actual) == rows(
        create_local_df(
            spark, brute_force_pairs(make_near_duplicate_rows(), 5, 80), actual.schema
        )
    )


def test_deduplicate_preserves_components_when_skipping_connected_pairs(spark):
    docs = make_near_duplicate_rows()[len(EDGE_CASE_ROWS) :]
    deduplicated_df = (
        JaccardJoin(tile_shingles=400)
        .deduplicate(documents(spark, docs))
        .select("doc_id")
    )
    assert rows(deduplicated_df) == sorted(
        {(component,) for _, _, component, _ in brute_force_pairs(docs, 5, 80)}
    )


def test_custom_width_and_threshold_without_broadcasts(spark, no_broadcasts):
    docs = [
        (doc_id, make_text(doc_id, 4 + doc_id % 5, syllables="a"))
        for doc_id in range(30)
    ]
    actual = JaccardJoin(width=2, percent=60).link(documents(spark, docs))
    assert rows(actual) == brute_force_pairs(docs, 2, 60)


def test_connected_components_of_long_paths(spark):
    path = random.Random(0).sample(range(24), 24)
    edges = create_local_df(
        spark,
        [*zip(path, path[1:]), (50, 51), (51, 50), (60, 60)],
        "a bigint, b bigint",
    )
    assert rows(connected_components(edges)) == [
        *((node, 0) for node in range(1, 24)),
        (51, 50),
    ]


def test_job_matches_reference_sql(spark, small_dir):
    actual = queries.near_duplicate_components(spark, small_dir).toArrow()
    assert_same_table(actual, run_sql(small_dir, queries_sql.NEAR_DUPLICATE_COMPONENTS))


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="percent"):
        JaccardJoin(percent=0)
