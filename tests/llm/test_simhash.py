import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from dayloom.llm import golay, reports
from dayloom.llm.simhash import group_fingerprints, find_near_duplicates
from tests.llm.corpus import documents, sort_rows, random_text, table
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    collect_sorted_rows,
    sample_dir,
    sample_rows,
    override_settings,
)


def simhash(text):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_cluster_labels(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(labels)).min(axis=1)
    ):
        labels = next_labels
    return labels.tolist()


def to_signed_int64(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def test_report_matches_all_pairs_comparison(spark):
    docs = sorted(sample_rows("sf0.01", "documents"), key=lambda doc: doc["doc_id"])
    fingerprints = [simhash(doc["text"]) for doc in docs]
    assert collect_sorted_rows(reports.near_copies(spark, sample_dir("sf0.01"))) == [
        (doc["doc_id"], f"{fingerprint:016x}", docs[label]["doc_id"])
        for doc, fingerprint, label in zip(
            docs, fingerprints, brute_force_cluster_labels(fingerprints, 3)
        )
    ]


def test_each_fingerprint_is_assigned_to_one_of_4096_anchors(spark):
    fingerprints = spark.range(60_000).selectExpr("xxhash64(id) AS fingerprint")
    assignments = golay.replicate_to_anchors(fingerprints, 1).filter("resident")
    count_exprs = ["count(*)", "count(DISTINCT fingerprint)", "count(DISTINCT anchor)"]
    assert tuple(assignments.selectExpr(*count_exprs).first()) == (60_000, 60_000, 4096)


@pytest.mark.parametrize(
    ("max_distance", "tile_size"), [(3, 1000), (3, 16), (1, 1000), (0, 1000)]
)
def test_components_match_brute_force_on_chains_and_dense_clusters(
    spark, max_distance, tile_size
):
    rng = random.Random(5)
    fingerprints = [rng.getrandbits(64) for _ in range(30)]
    for step in range(600):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(rng.choice([23, 64])), step % 6)
        )
        fingerprints.append(
            (fingerprints[0] if step % 4 == 0 else rng.choice(fingerprints)) ^ flip_mask
        )
    df = table(
        spark,
        enumerate(map(to_signed_int64, fingerprints)),
        doc_id=pa.int64(),
        fingerprint=pa.int64(),
    )
    with override_settings(spark, CLUSTER_LIKE_SETTINGS):
        grouped = group_fingerprints(df, max_distance, tile_size)
        expected = list(
            enumerate(brute_force_cluster_labels(fingerprints, max_distance))
        )
        assert collect_sorted_rows(grouped, "doc_id", "component_id") == expected


def test_edge_case_rows_get_fingerprint_and_component_id(spark):
    long_text = random_text(1, 200_000)
    components = {
        1: [(1, None), (2, ""), (3, " \t\n")],
        4: [(4, "Two  Words"), (4, "Two  Words"), (None, "two\nwords")],
        5: [(5, long_text), (6, long_text + " more")],
        7: [(7, "a tie of\N{NO-BREAK SPACE}two Éclairs")],
        None: [(None, "alone")],
    }
    result = find_near_duplicates(documents(spark, sum(components.values(), [])))
    assert collect_sorted_rows(
        result, "doc_id", "fingerprint", "component_id"
    ) == sort_rows(
        (doc_id, to_signed_int64(simhash(text)), component_id)
        for component_id, members in components.items()
        for doc_id, text in members
    )


def test_empty_table_has_no_near_duplicates(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
