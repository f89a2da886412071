"""Tests for SimHash fingerprints, the grid join and connected components against brute force."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from promptmill.llm import jobs
from promptmill.llm.dedup.components import connected_components
from promptmill.llm.dedup.popcount_grid import PopcountGrid
from promptmill.llm.dedup.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from promptmill.operators import hot_keys
from tests.llm.support import (
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)
from tests.support.helpers import assert_rows_equal, records, collect_rows


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )


def reference_connected_components(
    fingerprints: list[int], max_distance: int = 3
) -> list[int]:
    """Return the lowest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    roots = {}
    for root in range(len(values)):
        frontier = [root]
        while frontier:
            if (current := frontier.pop()) not in roots:
                roots[current] = root
                frontier += np.flatnonzero(
                    np.bitwise_count(values ^ values[current]) <= max_distance
                ).tolist()
    return [roots[index] for index in range(len(values))]


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def test_job_matches_brute_force(spark, sample_dir, tmp_path):
    texts = [row["text"] for row in records(sample_dir, "documents")]
    texts += [f"{text} and more" for text in texts[:300]]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    fingerprints = list(map(plain_fingerprint, texts))
    roots = reference_connected_components(fingerprints)
    assert any(fingerprints[root] != value for value, root in zip(fingerprints, roots))
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in enumerate(fingerprints)
    ]
    assert_rows_equal(jobs.near_duplicates(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "grid",
    [
        PopcountGrid(block_rows=8),
        PopcountGrid(5, segment_bits=8, divided_groups=2),
        PopcountGrid(0),
        PopcountGrid().sized_for(10**11),
    ],
)
def test_grid_components_match_all_pairs_comparison(spark, grid):
    rng = random.Random(1)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(700):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    values = sorted(
        {*values, *(values[5] ^ flip_mask << 20 for flip_mask in range(100))},
        key=signed,
    )

    edges = collect_rows(
        grid.links(
            spark.createDataFrame(
                [(signed(value),) for value in values], "fingerprint long"
            )
        )
    )
    components = {signed(value): {signed(value)} for value in values}
    for high, low in edges:
        components.update(
            dict.fromkeys(merged := components[high] | components[low], merged)
        )
    roots = reference_connected_components(values, grid.max_distance)
    assert [min(components[signed(value)]) for value in values] == [
        signed(values[root]) for root in roots
    ]


def test_grid_is_refined_only_when_it_reduces_cost():
    grid = PopcountGrid()
    assert grid.sized_for(0) == grid.sized_for(10**8) == grid
    assert (
        grid.sized_for(10**11).cost_per_point(10**11) < grid.cost_per_point(10**11) / 10
    )


def test_grid_point_encodes_segment_popcounts(spark):
    value = 0xF0E1_0000_7355_AC01
    point = (
        spark.range(1)
        .select(PopcountGrid(segment_bits=4).point(F.lit(signed(value))))
        .first()[0]
        % 2**64
    )
    assert f"{point:016x}" == "f071000073333301"


def test_connected_components_resolves_chains_and_hubs_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_ROWS", 0)
    chain = random.Random(2).sample(range(24), 24)
    pairs = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 140))]
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs * 2], "high long, low long"
    )
    expected = [
        *((node, 0) for node in range(1, 24)),
        *((node, 100) for node in [*range(101, 140), 500]),
    ]
    assert_rows_equal(connected_components(edges_df), expected)


LONG_TEXT = make_random_text(1, 100_000)
EDGE_CASE_ROWS = [
    *[(9, None), (8, ""), (7, " \n\v")],
    *[(6, "Two WORDS"), (6, "Two WORDS"), (None, "two\twords")],
    *[(5, "É"), (5, "é"), (None, "no id")],
    *[(4, LONG_TEXT), (3, LONG_TEXT + " more")],
]


def test_assigns_groups_to_edge_case_rows(spark):
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    roots = [7, 7, 7, 6, 6, 6, 5, 5, None, 3, 3]
    assert_rows_equal(
        groups_df,
        [
            (doc_id, signed(plain_fingerprint(text)), root)
            for (doc_id, text), root in zip(EDGE_CASE_ROWS, roots)
        ],
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    documents_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    passthrough_values = (None, *["mine"] * (len(documents_df.columns) - 3))
    assert_rows_equal(
        deduplicated_df,
        [EDGE_CASE_ROWS[index] + passthrough_values for index in (2, 3, 6, 7, 8, 10)],
    )


def test_rejects_invalid_grid_parameters():
    with pytest.raises(ValueError, match="a segment for each"):
        PopcountGrid(max_distance=3, segment_bits=16)
