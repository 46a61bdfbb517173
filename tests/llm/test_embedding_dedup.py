"""The similarity join of embeddings against comparing all pairs, on small vectors made up here."""

import numpy as np
import pytest

from contrail.llm.embedding_dedup import near_blocks, similar_vectors

SCHEMA = "vec_id long, embedding array<double>, n_links int, label int"


def all_pairs(rows: list[tuple[int, list | None]], min_cosine: float) -> dict:
    def alike(a, b) -> bool:
        usable = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and any(v) for v in (a, b)]
        if not all(usable) or len(a) != len(b):
            return False
        a, b = (np.array(v) / np.abs(v).max() for v in (a, b))
        return a @ b / np.sqrt((a @ a) * (b @ b)) >= min_cosine
    near = {i: [j for j, w in rows if i != j and alike(v, w)] for i, v in rows}
    group = {i: i for i in near}
    while (after := {i: min([group[i], *(group[j] for j in near[i])]) for i in near}) != group:
        group = after
    return {i: (len(near[i]), group[i], group[i] == i) for i in near}


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, list | None]]:
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 10))
    found = [centres[k % 12] + rng.normal(size=10) * 0.02 * (k % 9) for k in range(240)]
    found += [rng.normal(size=10) for _ in range(100)] + [found[0]] * 30 + [found[1] * 1e200, found[1] * 1e-200]
    found += [np.array([1.0, 2.0]), np.array([2.0, 4.0]), np.array([3.0]), np.array([-1.0])]
    odd = [None, [], [0.0] * 10, [None] * 10, [1.0] * 9 + [None], [1.0] * 9 + [float("nan")], [1.0] * 9 + [float("inf")]]
    return [(1000 - k, v if v is None or isinstance(v, list) else v.tolist()) for k, v in enumerate(found + odd)]


@pytest.mark.parametrize("piece_rows", [16, 8192])
def test_links_match_comparing_all_pairs(spark, rows, piece_rows):
    vectors = spark.createDataFrame([(*r, 1, None) for r in rows], SCHEMA).repartition(4)
    found = similar_vectors(vectors, piece_rows=piece_rows).collect()
    assert {r["vec_id"]: tuple(r)[1:] for r in found} == all_pairs(rows, 0.95)


def test_repeated_and_missing_ids_and_no_rows(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0], 0, 0), (1, [0.0, 1.0], 0, 0), (None, [0.0, 2.0], 0, 0), (None, None, 0, 0)], SCHEMA)
    found = sorted((tuple(r) for r in similar_vectors(vectors).collect()), key=repr)
    assert found == sorted([(1, 0, 1, True), (1, 1, 1, True), (None, 1, 1, False), (None, 0, None, True)], key=repr)
    assert similar_vectors(vectors.limit(0)).count() == 0
    assert similar_vectors(vectors.where("embedding IS NULL")).count() == 1


def test_only_blocks_within_reach_are_compared():
    low = np.array([[0.0], [1.0], [2.0], [9.0]])
    found = set(near_blocks(low, low + 0.5, range(4), range(4), 0.6))
    assert found == {(0, 0), (1, 1), (2, 2), (3, 3), (0, 1), (1, 2)}
