"""Text and vehicle analyses against SQL statements or brute force."""

from __future__ import annotations

import pytest

from crashkit.plans import jobs
from crashkit.plans import texts as tx
from crashkit.plans import vehicles as vh
from table_checks import assert_same_rows, rows_of_spark, rows_of_sql

CASES = [
    (jobs.charge_category_counts, tx.CHARGE_CATEGORY_COUNTS_SQL),
    (jobs.charge_text_variants, tx.CHARGE_TEXT_VARIANTS_SQL),
    (jobs.zip_normalize, tx.ZIP_NORMALIZE_SQL),
    (jobs.damaged_property_terms, tx.DAMAGED_PROPERTY_TERMS_SQL),
    (jobs.narrative_keyword_counts, tx.NARRATIVE_KEYWORD_COUNTS_SQL),
    (jobs.vin_make_conflicts, vh.VIN_MAKE_CONFLICTS_SQL),
    (jobs.repeat_vin_crashes, vh.REPEAT_VIN_CRASHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    got = rows_of_spark(job(spark, folder))
    want = rows_of_sql(folder, sql)
    assert_same_rows(got, want)


def test_whole_word_and_normalisation_rules(spark):
    from pyspark.sql import functions as F

    from crashkit.functions.text import charge_category, contains_word, normalize_text

    # Made-up charge and property texts for the test.
    rows = [("  fail to control   SPEED ",), ("Signal pole",), ("SIGNS",), ("sign",), (None,), ("DWI - intoxicated",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(
        normalize_text("t").alias("n"), charge_category("t").alias("c"), contains_word("t", "SIGN").alias("w")
    ).collect()
    assert got[0]["n"] == "FAIL TO CONTROL SPEED" and got[0]["c"] == "speed"
    assert [r["w"] for r in got] == [False, False, False, True, None, False]
    assert got[4]["c"] == "missing" and got[5]["c"] == "alcohol" and got[1]["c"] == "other"
    again = df.select(normalize_text(normalize_text(F.col("t"))).alias("n2"), normalize_text("t").alias("n"))
    assert all(r["n"] == r["n2"] for r in again.collect())


def test_vin_components_match_union_find(spark, odd):
    edges = rows_of_sql(
        odd, "SELECT DISTINCT VIN, CRASH_ID FROM units WHERE VIN IS NOT NULL AND length(VIN) = 17 AND VIN <> 'UNKNOWN'"
    )
    parent: dict = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    by_vin: dict = {}
    for vin, crash in edges:
        by_vin.setdefault(vin, set()).add(crash)
    for crashes in by_vin.values():
        if len(crashes) >= 2:
            first, *rest = sorted(crashes)
            for c in rest:
                ra, rb = find(first), find(c)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups: dict = {}
    for c in list(parent):
        groups.setdefault(find(c), []).append(c)
    want = sorted((c, min(g), len(g)) for g in groups.values() if len(g) >= 2 for c in g)
    got = sorted(tuple(r) for r in jobs.vin_crash_components(spark, odd).collect())
    assert got == want
    assert len(want) > 0


def test_approx_distinct_vins_within_five_percent(spark, odd):
    exact = dict(rows_of_sql(odd, vh.DISTINCT_VINS_BY_MAKE_SQL))
    got = {r["make"]: r["approx_vins"] for r in jobs.approx_distinct_vins_by_make(spark, odd).collect()}
    assert set(got) == set(exact)
    for make, n in exact.items():
        assert abs(got[make] - n) <= 0.05 * n, make


def test_approx_top_charge_texts_bounds(spark, odd):
    exact = dict(
        rows_of_sql(odd, f"SELECT {tx._norm_sql('CHARGE')}, COUNT(*) FROM charges WHERE CHARGE IS NOT NULL GROUP BY 1")
    )
    total = sum(exact.values())
    got = {r["charge_norm"]: r["approx_charges"] for r in jobs.approx_top_charge_texts(spark, odd).collect()}
    for text, n in exact.items():
        if n >= 0.01 * total:
            assert text in got, text
        if n < 0.005 * total:
            assert text not in got, text
    for text, est in got.items():
        assert abs(est - exact[text]) <= 0.005 * total
