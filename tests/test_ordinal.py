"""Positions in sorted order within groups, computed without sorting a group
inside one task, against plain Python sorting on a deliberately skewed input
(one group holds most rows)."""

from __future__ import annotations

import random

from vendaflow.operators.ordinal import with_sorted_position


def test_positions_match_sorting_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = {("hot", v) for v in rng.sample(range(-10**9, 10**9), 5000)}
    for g in range(20):
        rows |= {(f"g{g}", v) for v in rng.sample(range(1000), rng.randint(1, 30))}
    df = spark.createDataFrame(sorted(rows), "grp string, value long").repartition(7)
    got = {(r.grp, r.value): r.position
           for r in with_sorted_position(df, ["grp"], "value").collect()}
    expected = {}
    for grp in {g for g, _ in rows}:
        for i, v in enumerate(sorted(v for g, v in rows if g == grp)):
            expected[(grp, v)] = i
    assert got == expected
