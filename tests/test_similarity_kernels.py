"""The NumPy parts of the similarity searches."""

import numpy as np
import pandas as pd

from parley.operators import similarity as S


def test_a_searched_vector_is_sent_once_with_its_blocks():
    rng = np.random.default_rng(4)
    centres = S._unit(rng.normal(size=(300, 16)))
    blocks = S._group_clusters(centres, np.full(300, 10), 1_000)
    sizes = np.bincount(blocks) * 10
    assert sizes.max() <= 1_000 and len(sizes) <= 6
    vectors = rng.normal(size=(2_500, 16))
    batch = pd.DataFrame({"vec_id": range(2_500), "vec": list(vectors)})
    # Wide clusters: each of them may hold a close vector, so all blocks are searched.
    parts = list(S._probe_assigner(centres, np.full(300, 3.0), blocks, 3, 0.3)([batch]))
    assert sum(map(len, parts)) == 2_500
    assert all(list(b) == list(range(len(sizes))) for p in parts for b in p["blocks"])
    # Narrow ones: the blocks of the three nearest clusters.
    got = pd.concat(S._probe_assigner(centres, np.full(300, -np.inf), blocks, 3, 0.3)([batch]))
    near = np.argsort(-(S._unit(vectors) @ centres.T), axis=1)[:, :3]
    assert [list(b) for b in got["blocks"]] == [sorted(set(blocks[row])) for row in near]


def test_greatest_values_by_strips_equal_a_full_sort():
    rng = np.random.default_rng(8)
    for columns in (1, 64, 192, 700, 1_000):
        values = rng.integers(0, 40, (50, columns)).astype(float)  # many ties
        assert (S._top(values, 3) == np.argsort(-values, axis=1, kind="stable")[:, :3]).all()


def test_blocks_grow_with_the_vectors(spark):
    """Large sets have larger blocks, so a vector is sent to fewer tasks."""
    vectors = S.usable_vectors(spark.range(70_000).selectExpr("id vec_id", "array(1D, double(id)) embedding"))
    assert [tuple(r) for r in S.block_counts(vectors).collect()] == [(2, 16)]


def test_copies_of_a_row_leave_room_for_other_neighbours():
    rows = [(i, np.array([1.0, i / 10])) for i in (0, 1, 1, 1, 2, 3, 4)]
    group = pd.DataFrame([(role, *r) for role in "qm" for r in rows], columns=["_role", "vec_id", "vec"])
    got = S._probe_kernel(3)(group)
    assert sorted(set(got.loc[got["vec_id"] == 0, "neighbor_id"])) == [1, 2, 3]
