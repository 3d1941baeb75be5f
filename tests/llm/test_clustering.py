"""Test zone-map k-means against a brute-force reference implementation on synthetic vectors."""

import hashlib
import itertools
import math

import numpy as np
import pytest

from tests.llm.corpora import create_corpus_df
from tests.support import row_multiset, read_table_rows
from tripleframe.llm import jobs
from tripleframe.llm.clustering import cluster_vectors
from tripleframe.llm.zone_maps import Grid, unpack_blocks, build_blocks, hilbert_keys

SCHEMA = "vec_id long, embedding array<double>"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_k_means(rows, clusters, dimensions, seed):
    valid_points = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == dimensions
        if all(x is not None and math.isfinite(x) for x in vector)
    ]
    candidates = sorted(
        (vec_id is None, sha256(f"{seed}:{vec_id}"), point)
        for vec_id, point in valid_points
    )
    centroids = [point for *_, point in candidates[:clusters]]

    def find_nearest_centroid(point):
        sq_distances = (
            sum((x - y) ** 2 for x, y in zip(point, centroid)) for centroid in centroids
        )
        return min(enumerate(sq_distances), key=lambda pair: pair[::-1])

    for _ in range(10):
        labels = [find_nearest_centroid(point)[0] for _, point in valid_points]
        for cluster in set(labels):
            points = [
                point
                for (_, point), label in zip(valid_points, labels)
                if label == cluster
            ]
            centroids[cluster] = [sum(axis) // len(points) for axis in zip(*points)]
    return [
        (vec_id, *find_nearest_centroid(point)) for vec_id, point in valid_points
    ], centroids


def assert_matches_reference(spark, rows, clusters, dimensions, block_size=8):
    result = cluster_vectors(
        create_corpus_df(spark, rows, schema=SCHEMA),
        clusters,
        dimensions,
        seed=1,
        block_size=block_size,
    )
    members, centroids = reference_k_means(rows, clusters, dimensions, seed=1)
    sq_distances = [
        [sq_dist for _, cluster, sq_dist in members if cluster == n]
        for n in range(len(centroids))
    ]
    assert row_multiset(result.members) == row_multiset(members)
    assert row_multiset(result.clusters) == row_multiset(
        (n, centroid, len(sq_distances[n]), sum(sq_distances[n]))
        for n, centroid in enumerate(centroids)
    )


def make_blobs(count: int) -> np.ndarray:
    rng = np.random.default_rng(5)
    return rng.uniform(-9, 9, (6, 3))[rng.integers(6, size=count)] + rng.random(
        (count, 3)
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (5, 2), (2, 8)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    sorted_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(sorted_cells, axis=0)).sum(1) == 1).all()


def test_bounding_boxes_prune_most_centroids_but_never_the_nearest(spark):
    points = np.floor(make_blobs(4000) * 1024).astype(int)
    vectors_df = spark.createDataFrame(
        enumerate(points.tolist()), "id long, point array<long>"
    )
    grid = Grid.around(vectors_df)
    blocks = list(unpack_blocks(build_blocks(vectors_df, grid, 32).toArrow(), grid))
    centroids = points[:24] - grid.origin
    assert sum(len(block.points) for block in blocks) == len(points)
    assert (
        np.mean([len(block.candidates(centroids)) for block in blocks])
        < len(centroids) / 4
    )
    for block in blocks:
        sq_distances = ((block.points[:, None] - centroids) ** 2).sum(2)
        assert (block.nearest(centroids) == sq_distances.argmin(1)).all()


def test_handles_invalid_and_duplicate_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0] * 4,
        [0.0, None, 1.0],
        [math.nan] * 3,
        [0.0, 0.0, -math.inf],
    ]
    rows = [
        *enumerate(make_blobs(300).tolist()),
        *((900, vector) for vector in invalid_vectors),
    ]
    rows += [
        (None, [-0.0001, 0.0, 1e6]),
        (5, [1.0, 2.0, 3.0]),
        *[(7, [4.0, 4.0, 4.0])] * 150,
    ]
    assert_matches_reference(spark, rows, clusters=5, dimensions=3)


def test_ties_resolve_to_first_centroid_and_empty_clusters_are_retained(spark):
    lattice = list(itertools.product([-2 / 1024, 0.0, 2 / 1024], repeat=2)) * 3
    assert_matches_reference(
        spark, list(enumerate(lattice)), clusters=8, dimensions=2, block_size=2
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [2.0]), (None, [0.5]), (1, [1.0])]]
)
def test_fewer_vectors_than_clusters(spark, rows):
    assert_matches_reference(spark, rows, clusters=8, dimensions=1)


def test_rejects_distances_that_overflow_64_bits(spark):
    with pytest.raises(ValueError, match="too far apart"):
        cluster_vectors(spark.createDataFrame([(1, [0.0]), (2, [1e30])], SCHEMA), 2, 1)


def test_job_reports_expected_inertia_and_digests(spark, data_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(data_dir, "embeddings")
    ]
    members, centroids = reference_k_means(rows, clusters=8, dimensions=64, seed=3)
    inertia = [
        sum(sq_dist for _, cluster, sq_dist in members if cluster == n)
        for n in range(8)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertia[row[1]], sum(inertia), digests[row[1]]) for row in members
    ]
    assert row_multiset(jobs.embedding_clusters(spark, data_dir)) == row_multiset(
        expected
    )
