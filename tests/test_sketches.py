"""Approximate statistics stay within their stated error of the exact answers."""

import bisect
import math

from rankforge.jobs import sketches, survey
from tests.helpers import duck

CLEAN = """
WITH firsts AS (
  SELECT * FROM attribute_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
)
SELECT lower(regexp_replace(attribute, '^\\s+|\\s+$', '', 'g')) AS attribute, panda_id, value
FROM firsts WHERE attribute IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
"""


def _sorted_values(con, where=""):
    per = {}
    for attribute, panda_id, value in con.execute(f"SELECT * FROM ({CLEAN}) {where}").fetchall():
        per.setdefault(attribute, []).append((panda_id, value))
    return per


def _within(sorted_vals, v, target, slack):
    lo = bisect.bisect_left(sorted_vals, v)
    hi = bisect.bisect_right(sorted_vals, v)
    assert hi > lo, f"{v} does not occur among the values"
    # positions lo+1 .. hi hold v; one must be within slack of target
    return (lo + 1 - slack) <= target <= (hi + slack)


def test_approx_quantiles_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    con = duck(folder)
    exact = {a: sorted(v for _, v in rows) for a, rows in _sorted_values(con).items()}
    got = sketches.approx_quantiles(spark, folder).collect()
    assert len(got) == 5 * len(exact)
    by_attr = {}
    for r in got:
        vals = exact[r["attribute"]]
        n = len(vals)
        assert _within(vals, r["value"], math.ceil(r["q"] * n), 0.01 * n)
        by_attr.setdefault(r["attribute"], []).append((r["q"], r["value"]))
    for pairs in by_attr.values():
        values = [v for _, v in sorted(pairs)]
        assert values == sorted(values)


def test_approx_median_per_panda_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    con = duck(folder)
    per_panda = {}
    for a, rows in _sorted_values(con).items():
        if a != "heart_rate":
            continue
        for panda_id, v in rows:
            if panda_id is not None:
                per_panda.setdefault(panda_id, []).append(v)
    got = sketches.approx_median_per_panda(spark, folder).collect()
    assert len(got) == len(per_panda)
    for r in got:
        vals = sorted(per_panda[r["panda_id"]])
        n = len(vals)
        assert r["n"] == n
        assert _within(vals, r["median_approx"], math.ceil(n / 2), max(1, 0.01 * n))


def test_approx_heavy_values_cover_heavy_and_skip_light(spark, data_root):
    folder = f"{data_root}/sf0.01"
    con = duck(folder)
    sql = f"""
    WITH firsts AS (
      SELECT * FROM attribute_readings
      QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
    ), clean AS (
      SELECT lower(regexp_replace(attribute, '^\\s+|\\s+$', '', 'g')) AS attribute,
             CASE WHEN value = 0 THEN 0.0 ELSE value END AS value
      FROM firsts WHERE attribute IS NOT NULL AND value IS NOT NULL
    )
    SELECT attribute, value, count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS share
    FROM clean GROUP BY 1, 2
    """
    exact = {}
    for a, v, share in con.execute(sql).fetchall():
        exact[(a, "nan" if math.isnan(v) else v)] = share
    got = {(r["attribute"], "nan" if math.isnan(r["value"]) else r["value"]): r["share_approx"]
           for r in sketches.approx_heavy_values(spark, folder).collect()}
    for key, share in exact.items():
        if share >= 0.05:
            assert key in got
        if key in got:
            assert share >= 0.04
            assert abs(got[key] - share) <= 0.01


def test_approx_distinct_values_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {r["col_index"]: r["n_distinct"] for r in survey.distinct_value_counts(spark, folder).collect()}
    got = survey.approx_distinct_values(spark, folder).collect()
    assert len(got) == len(exact) == 8
    for r in got:
        assert abs(r["n_distinct_approx"] - exact[r["col_index"]]) <= 0.05 * exact[r["col_index"]]
