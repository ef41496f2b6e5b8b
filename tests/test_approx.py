"""Approximate jobs stay within their stated error against exact answers from DuckDB."""

from __future__ import annotations

import math

import pytest

from pitlane.plans import approx_jobs
from pitlane.plans.reference_sql import LATEST, QUICK, PENALIZED
from tests.conftest import data_dir, duck_for

CLEAN = f"""WITH {LATEST},
{QUICK}
SELECT q.*, q.lap_time_ms / 1000.0 AS lap_s, s.venue_id, s.series, s.season FROM quick q JOIN schedule s USING (race_id)
WHERE pit_in_ms IS NULL AND pit_out_ms IS NULL AND is_accurate"""


def _rank_ok(values: list[float], got: float, target_rank: int, tol: float) -> bool:
    """``got`` is a group value whose 1-based rank range meets target_rank +- tol."""
    values = sorted(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and any(abs(r - target_rank) <= tol for r in ranks)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_lap_time_quantiles(spark, folder):
    con = duck_for(folder)
    exact = con.execute(f"SELECT venue_id, list(lap_s) AS v FROM ({CLEAN}) GROUP BY venue_id").fetchall()
    got = {r["venue_id"]: r for r in approx_jobs.approx_lap_time_quantiles(spark, folder).collect()}
    assert set(got) == {v for v, _ in exact}
    for venue, vals in exact:
        n = len(vals)
        row = got[venue]
        assert row["n"] == n
        for q, name in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            assert _rank_ok(vals, row[name], math.ceil(q * n), 0.01 * n + 1e-9), (venue, name)


def test_driver_median_lap(spark, folder):
    con = duck_for(folder)
    exact = con.execute(f"""SELECT series, season, driver, list(lap_s) FROM ({CLEAN})
                            WHERE driver IS NOT NULL GROUP BY ALL""").fetchall()
    got = {(r["series"], r["season"], r["driver"]): r
           for r in approx_jobs.approx_driver_median_lap(spark, folder).collect()}
    assert len(got) == len(exact)
    for s, y, d, vals in exact:
        n = len(vals)
        row = got[(s, y, d)]
        assert row["n"] == n
        assert _rank_ok(vals, row["median_s"], math.ceil(n / 2), max(1.0, 0.01 * n))


def test_distinct_drivers(spark, folder):
    con = duck_for(folder)
    exact = dict(((s, y), (e, n)) for s, y, e, n in con.execute("""
        SELECT series, season, count(DISTINCT driver), count(*) FROM laps JOIN schedule USING (race_id)
        WHERE driver IS NOT NULL GROUP BY ALL
        UNION ALL
        SELECT 'ALL', 0, count(DISTINCT (series, driver)), count(*) FROM laps JOIN schedule USING (race_id)
        WHERE driver IS NOT NULL""").fetchall())
    got = {(r["series"], r["season"]): (r["est"], r["laps"])
           for r in approx_jobs.approx_distinct_drivers(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, (e, n) in exact.items():
        assert got[k][1] == n
        assert abs(got[k][0] - e) <= 0.05 * e


def test_feature_medians(spark, folder):
    con = duck_for(folder)
    rows = con.execute(f"""WITH {PENALIZED},
        best AS (SELECT series, season, max(points) AS mx FROM team_points GROUP BY ALL),
        score AS (SELECT t.series, t.season, t.team, CASE WHEN b.mx <> 0 THEN t.points / b.mx END AS ts
                  FROM team_points t JOIN best b USING (series, season)),
        ds AS (SELECT r.series, r.season, r.driver, s.ts FROM roster r
               LEFT JOIN score s ON s.series = r.series AND s.season = r.season AND s.team = r.team)
        SELECT p.race_id, list(p.qualifying_s) FILTER (WHERE p.qualifying_s IS NOT NULL),
               list(ds.ts) FILTER (WHERE ds.ts IS NOT NULL)
        FROM penalized p LEFT JOIN schedule s USING (race_id)
        LEFT JOIN ds ON ds.series = s.series AND ds.season = s.season AND ds.driver = p.driver
        GROUP BY p.race_id""").fetchall()
    got = {r["race_id"]: r for r in approx_jobs.approx_feature_medians(spark, folder).collect()}
    assert set(got) == {r[0] for r in rows}
    for race, qs, ts in rows:
        row = got[race]
        for vals, n_name, med in ((qs or [], "n_q", "med_q"), (ts or [], "n_team", "med_team")):
            assert row[n_name] == len(vals)
            if vals:
                assert _rank_ok(vals, row[med], math.ceil(len(vals) / 2), max(1.0, 0.01 * len(vals)))
            else:
                assert row[med] is None
