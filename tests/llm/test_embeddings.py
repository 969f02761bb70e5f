"""Near-duplicate vectors against all pairs, on vectors drawn for the tests."""

from __future__ import annotations

import numpy as np

from monthcast.llm.embeddings import near_duplicate_vectors, unit

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def all_pairs(rows: list[tuple], cosine: float) -> dict[int, tuple[int, int]]:
    """Links and lowest reachable id by comparing every sound vector with every other."""
    sound = [i for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    vectors = {i: v for i, v, _ in rows}
    matrix = unit(np.array([vectors[i] for i in sound]))
    near = matrix @ matrix.T >= cosine
    lowest = np.array(sound)
    while True:
        lower = np.array([lowest[row].min() for row in near])
        if (lower == lowest).all():
            break
        lowest = lower
    found = {i: (0, i) for i, _, _ in rows}
    return found | {i: (int(row.sum()) - 1, int(low)) for i, row, low in zip(sound, near, lowest)}


def near(vector: np.ndarray, cosine: float, draw: np.random.Generator) -> np.ndarray:
    """A vector at the given cosine from another."""
    other = draw.normal(size=vector.shape)
    other -= (other @ vector) * vector
    return cosine * vector + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


def test_links_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    vectors = list(unit(draw.normal(size=(1500, 48))))
    vectors += [near(v, c, draw) for v, c in zip(vectors[:600], draw.uniform(0.93, 1, 600))]
    vectors += [near(vectors[700], c, draw) for c in draw.uniform(0.96, 1, 700)]  # a third in one place, not all linked
    vectors += [vectors[800]] * 30 + [vectors[801] * 5]
    rows = [(i * 3, [float(x) for x in np.float32(v)], "x") for i, v in enumerate(vectors)]
    one = rows[0][1]
    odd = [None, [], [0.0] * 48, [None, *one[1:]], [float("nan"), *one[1:]], [float("inf"), *one[1:]]]
    rows += [(100000 + i, v, "x") for i, v in enumerate(odd)]

    found = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    wanted = all_pairs(rows, 0.95)
    assert len(found) == len(rows)
    assert all(found[i]["n_links"] <= n for i, (n, _) in wanted.items())
    assert sum(r["n_links"] for r in found.values()) >= 0.98 * sum(n for n, _ in wanted.values())
    assert sum(found[i]["component_id"] == low for i, (_, low) in wanted.items()) >= 0.98 * len(rows)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())


def test_vectors_of_other_lengths_and_none(spark):
    rows = [(1, [1.0, 0.0], ""), (2, [1.0, 0.0], ""), (3, [1.0], ""), (3, [2.0, 0.0], "")]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == [(1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (3, 2, 1, False)]
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([(1, None, "")], SCHEMA)).first()["kept"]
