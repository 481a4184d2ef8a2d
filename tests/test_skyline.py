from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql.functions import col

from tallyward.operators.skyline import with_pareto_frontier
from tests.support.compare import rows_of
from tests.support.tables import make_df


def test_pareto_frontier_matches_brute_force_with_ties_and_many_slabs(spark):
    rng = Random(0)
    pairs = [(rng.randrange(30), rng.randrange(30)) for _ in range(500)]
    rows = [
        *[("ties", *[rng.randrange(4) for _ in range(3)]) for _ in range(30)],
        *[("traded", x, y, rng.randrange(3) - x - y) for x, y in pairs],
        *[(None, *[rng.randrange(1000) for _ in range(3)]) for _ in range(300)],
        *[("equal", 1, 1, 1), ("equal", 1, 1, 1), ("equal", 9, 9, None)],
    ]

    def is_pareto_optimal(group, *point) -> bool | None:
        other_points = [
            other
            for team, *other in rows
            if team == group and None not in other and other != list(point)
        ]
        return (
            None
            if None in point
            else not any(
                all(a >= b for a, b in zip(other, point)) for other in other_points
            )
        )

    # Tiny Arrow batches limit local pruning, so nearly all filtering happens in the slab stage.
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    points_df = make_df(session, "team string, x int, y int, z int", rows)
    result_df = with_pareto_frontier(
        points_df, ["team"], [col(name) for name in "xyz"], "best", slab_points=16
    )
    assert Counter(rows_of(result_df)) == Counter(
        (*row, is_pareto_optimal(*row)) for row in rows
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan
