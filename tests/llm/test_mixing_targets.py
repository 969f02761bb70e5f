"""Targets of sources against sharing the budget again and again, on sources made up for the tests."""

from __future__ import annotations

import random

import pytest

from monthcast.llm.mixing import source_targets


def shared_again(sizes: list[tuple[str | None, int]]) -> dict[str | None, float]:
    """Share by weight, stop sources at twice their size, and share what is left among the others."""
    names = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weights = {name: (3, 1, 2)[k % 3] for k, (name, _) in enumerate(names)}
    most = {name: 2.0 * size for name, size in sizes}
    targets, left, open_ = {}, 1.5 * sum(size for _, size in sizes), set(weights)
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] >= most[s]}
        if not full:
            return targets | {s: level * weights[s] for s in open_}
        targets |= {s: most[s] for s in full}
        left -= sum(most[s] for s in full)
        open_ -= full
    return targets


@pytest.mark.parametrize("seed", range(12))
def test_targets_equal_repeated_sharing(spark, seed):
    draw = random.Random(seed)
    sizes = [(f"s{i}", draw.choice([0, 100, 300, 300, draw.randrange(5000)])) for i in range(draw.randrange(1, 9))]
    sizes += [(None, draw.choice([0, 100, 200]))] * (seed % 3 > 0)
    if seed == 1:
        sizes = [("a", 300), (None, 100)]  # both reach their limits at the same level
    found = source_targets(spark.createDataFrame(sizes, "source string, source_size long"))
    assert {r["source"]: r["target"] for r in found.collect()} == pytest.approx(shared_again(sizes))
