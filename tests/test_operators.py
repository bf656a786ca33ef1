"""Operators against brute-force versions on small, hand-built rows that
include NULL keys, NULL attributes and repeated rows."""

from __future__ import annotations

import math
import random
from hypothesis import strategies as st
from crashkit.operators.quantiles import exact_quantiles
from crashkit.operators.versions import latest_rows

KEYS = st.sampled_from([1, 2, 3])
ATTRS = st.sampled_from(["A", "B", None])


def test_exact_quantiles_nearest_rank(spark):
    rng = random.Random(3)
    rows = [("g1", rng.randint(0, 40)) for _ in range(97)] + [("g2", v) for v in (5, 5, 5, 7)]
    rows += [("g3", None), ("g1", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    qs = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    for spread in (False, True):
        got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", qs, "n", spread=spread).collect()}
        assert set(got) == {"g1", "g2"}
        for g in ("g1", "g2"):
            vals = sorted(v for gg, v in rows if gg == g and v is not None)
            assert got[g]["n"] == len(vals)
            for name, q in qs.items():
                assert got[g][name] == vals[max(1, math.ceil(q * len(vals) - 1e-12)) - 1], (g, name, spread)


def test_latest_rows_keeps_highest_version_and_ignores_repeats(spark):
    rows = [(1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (2, 1, None), (3, 3, "x"), (3, 1, "y")]
    df = spark.createDataFrame(rows, "id long, v int, c string")
    got = sorted(tuple(r) for r in latest_rows(df, "id", "v").collect())
    assert got == [(1, 2, "b"), (2, 1, None), (3, 3, "x")]
