"""Reference SQL (DuckDB dialect) for the jobs whose result can be stated exactly.

Each query runs over the feed tables registered as views under their own names
(``laps``, ``results``, ``entries``, ``schedule``, ``roster``, ``team_points``,
``forecast_payloads``, ``venues``). The test-suite runs them beside the Spark jobs
and compares rows. Shared steps are CTE fragments so every query states the same
cleaning rules once.
"""

from __future__ import annotations

# Newest delivery per lap.
LATEST = """latest AS (
  SELECT * FROM laps
  QUALIFY row_number() OVER (PARTITION BY lap_id ORDER BY recorded_at DESC) = 1
)"""

# Race laps strictly under 107% of the race's fastest lap.
QUICK = """race_laps AS (SELECT * FROM latest WHERE session_type = 'R'),
fastest AS (
  SELECT race_id, min(lap_time_ms) AS fastest_ms FROM race_laps
  WHERE lap_time_ms IS NOT NULL GROUP BY race_id
),
quick AS (
  SELECT r.*, f.fastest_ms FROM race_laps r JOIN fastest f USING (race_id)
  WHERE r.lap_time_ms IS NOT NULL AND r.lap_time_ms * 100 < f.fastest_ms * 107
)"""

WET = "(CASE WHEN compound IN ('WET', 'INTERMEDIATE') THEN true WHEN lap_time_ms > 110000 THEN true ELSE false END)"

PACE = """clean AS (
  SELECT * FROM quick
  WHERE pit_in_ms IS NULL AND pit_out_ms IS NULL AND is_accurate AND driver IS NOT NULL
),
pace_raw AS (
  SELECT s.series, s.season, c.driver, avg(c.lap_time_ms) / 1000.0 AS clean_air_pace_s, count(*) AS laps
  FROM clean c JOIN schedule s USING (race_id) GROUP BY ALL
),
pace AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY series, season ORDER BY clean_air_pace_s, driver) AS INTEGER)
         AS pace_rank
  FROM pace_raw
)"""

WET_STATS = f"""wet_laps AS (SELECT race_id, driver_number, lap_time_ms, {WET} AS is_wet FROM quick),
car AS (
  SELECT race_id, driver_number,
         count(*) FILTER (WHERE is_wet) AS n_wet, count(*) FILTER (WHERE NOT is_wet) AS n_dry,
         avg(lap_time_ms) FILTER (WHERE is_wet) / 1000.0 AS mean_wet_s,
         avg(lap_time_ms) FILTER (WHERE NOT is_wet) / 1000.0 AS mean_dry_s,
         sum(lap_time_ms) FILTER (WHERE is_wet) AS wet_ms, sum(lap_time_ms) FILTER (WHERE NOT is_wet) AS dry_ms
  FROM wet_laps GROUP BY ALL
),
stats AS (
  SELECT r.race_id, r.driver_number, r.driver, r.status,
         coalesce(c.n_wet, 0) AS n_wet, coalesce(c.n_dry, 0) AS n_dry, c.mean_wet_s, c.mean_dry_s,
         c.wet_ms, c.dry_ms,
         CAST(CASE WHEN r.status IS DISTINCT FROM 'Finished' AND coalesce(c.n_wet, 0) > 0 THEN 1 ELSE 0 END
              AS INTEGER) AS dnf
  FROM results r LEFT JOIN car c USING (race_id, driver_number)
)"""

WET_FACTORS = """totals AS (
  SELECT s.series, s.season, st.driver, CAST(sum(st.n_wet) AS BIGINT) AS n_wet,
         sum(st.wet_ms) / 1000.0 / nullif(sum(st.n_wet), 0) AS mean_wet,
         sum(st.dry_ms) / 1000.0 / nullif(sum(st.n_dry), 0) AS mean_dry,
         CAST(sum(st.dnf) AS BIGINT) AS dnf_count
  FROM stats st JOIN schedule s USING (race_id) GROUP BY ALL
),
scored AS (
  SELECT *, 1 + log10(1 + n_wet) AS exp_score, mean_wet / nullif(mean_dry, 0) AS perf_score FROM totals
),
raw AS (SELECT *, exp_score * perf_score * (1 + 0.02 * dnf_count) AS raw FROM scored),
wet AS (
  SELECT r.series, r.season, r.driver, r.n_wet, r.mean_wet, r.mean_dry, r.dnf_count, r.exp_score, r.perf_score,
         CASE WHEN m.mx > 0 THEN r.raw / (m.mx + 0.001) ELSE r.raw END AS wet_factor_adjusted
  FROM raw r JOIN (SELECT series, season, max(raw) AS mx FROM raw GROUP BY ALL) m USING (series, season)
)"""

STRIP = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"

STARTS = f"""starts AS (
  SELECT race_id, series, season, round,
         CASE WHEN date_text IS NOT NULL THEN
           try_strptime(CAST(season AS VARCHAR) || ' ' || {STRIP.format('date_text')} || ' '
                        || coalesce({STRIP.format('time_text')}, '06:00'), '%Y %B %d %H:%M') END AS race_start,
         CASE WHEN date_text IS NOT NULL THEN
           try_strptime(CAST(season AS VARCHAR) || ' ' || {STRIP.format('date_text')} || ' 06:00',
                        '%Y %B %d %H:%M') END AS day_0600
  FROM schedule
)"""

STEP_TYPE = '{"list": [{"dt_txt": "VARCHAR", "pop": "DOUBLE", "main": {"temp": "DOUBLE"}}]}'


def _parsed_steps(source: str) -> str:
    return f"""valid_payloads AS (
  SELECT payload_id, race_id, fetched_at, json_transform(payload, '{STEP_TYPE}') AS j
  FROM {source}
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload, '$.list') = 'ARRAY' ELSE false END
),
exploded AS (
  SELECT payload_id, race_id, fetched_at, j.list AS l, generate_subscripts(j.list, 1) AS i FROM valid_payloads
),
steps AS (
  SELECT payload_id, race_id, fetched_at, CAST(i - 1 AS INTEGER) AS pos,
         TRY_CAST(l[i].dt_txt AS TIMESTAMP) AS forecast_ts, l[i].pop AS pop, l[i].main.temp AS temp_c
  FROM exploded
)"""


LATEST_PAYLOAD = """chosen_payloads AS (
  SELECT * FROM forecast_payloads
  QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY fetched_at DESC, payload_id DESC) = 1
)"""

NEAREST = f"""{STARTS},
{LATEST_PAYLOAD},
{_parsed_steps('chosen_payloads')},
cand AS (
  SELECT s.race_id, st.pos, st.forecast_ts, st.pop, st.temp_c,
         abs(epoch(st.forecast_ts) - epoch(s.race_start)) AS gap_s
  FROM starts s JOIN steps st USING (race_id)
  WHERE s.race_start IS NOT NULL AND st.forecast_ts IS NOT NULL
),
best AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY gap_s, pos) = 1),
nearest AS (
  SELECT s.race_id, s.race_start, b.forecast_ts, b.gap_s,
         coalesce(b.pop, 0.0) AS rain_probability, coalesce(b.temp_c, 20.0) AS temperature_c
  FROM starts s LEFT JOIN best b USING (race_id)
)"""

PARSED = f"""stripped AS (SELECT *, {STRIP.format('time_text')} AS t FROM entries),
flags AS (
  SELECT *, coalesce(dnf_flag = 'DNF', false) OR coalesce(upper(t) = 'DNF', false) AS is_dnf,
         coalesce(regexp_full_match(t, '[0-9]+(\\.[0-9]+)?'), false) AS is_numeric
  FROM stripped
),
parsed AS (
  SELECT entry_id, race_id, driver,
         CASE WHEN NOT is_dnf AND is_numeric THEN CAST(t AS DOUBLE) END AS qualifying_s,
         is_dnf, is_dnf OR is_numeric AS is_valid
  FROM flags
)"""

PENALIZED = f"""{PARSED},
penalized AS (
  SELECT p.entry_id, p.race_id, p.driver,
         CASE WHEN p.is_dnf THEN m.mx + 5 ELSE p.qualifying_s END AS qualifying_s, p.is_dnf
  FROM parsed p LEFT JOIN (SELECT race_id, max(qualifying_s) AS mx FROM parsed WHERE is_valid GROUP BY race_id) m
       USING (race_id)
  WHERE p.is_valid
)"""

SUMMARY = """q_laps AS (
  SELECT * FROM latest
  WHERE session_type = 'Q' AND driver IS NOT NULL AND lap_time_ms IS NOT NULL
    AND sector1_ms IS NOT NULL AND sector2_ms IS NOT NULL AND sector3_ms IS NOT NULL
),
summary AS (
  SELECT race_id, driver, avg(sector1_ms) / 1000.0 AS sector1_s, avg(sector2_ms) / 1000.0 AS sector2_s,
         avg(sector3_ms) / 1000.0 AS sector3_s,
         (avg(sector1_ms) + avg(sector2_ms) + avg(sector3_ms)) / 1000.0 AS total_sector_s,
         avg(lap_time_ms) / 1000.0 AS mean_lap_s, count(*) AS laps
  FROM q_laps GROUP BY ALL
)"""

# Valid entries with penalized qualifying time q and label y (mean complete qualifying lap).
ENTRANTS = f"""{LATEST},
{SUMMARY},
{PENALIZED},
entrants AS (
  SELECT p.entry_id, p.race_id, p.driver, p.is_dnf, p.qualifying_s AS q, s.mean_lap_s AS y
  FROM penalized p LEFT JOIN summary s USING (race_id, driver)
  WHERE p.qualifying_s IS NOT NULL
)"""

SPLIT = """split AS (
  SELECT entry_id, race_id, count(*) OVER (PARTITION BY race_id) AS race_rows,
         CAST(ceil(count(*) OVER (PARTITION BY race_id) * 0.2) AS BIGINT) AS race_test_rows,
         row_number() OVER (PARTITION BY race_id ORDER BY md5('34:' || CAST(entry_id AS VARCHAR)), entry_id)
           AS split_rank
  FROM penalized
)"""

CLEAN_AIR_PACE = f"""WITH {LATEST},
{QUICK},
{PACE}
SELECT series, season, driver, clean_air_pace_s, laps, pace_rank FROM pace"""

QUICK_CLEAN_LAPS = f"""WITH {LATEST},
{QUICK}
SELECT lap_id, race_id, driver, driver_number, lap_number, lap_time_ms / 1000.0 AS lap_s,
       fastest_ms / 1000.0 AS fastest_s
FROM quick WHERE pit_in_ms IS NULL AND pit_out_ms IS NULL AND is_accurate"""

WET_LAP_FLAGS = f"""WITH {LATEST},
{QUICK}
SELECT lap_id, race_id, driver_number, compound, lap_time_ms / 1000.0 AS lap_s, {WET} AS is_wet,
       CASE WHEN compound IN ('WET', 'INTERMEDIATE') THEN 'compound' WHEN lap_time_ms > 110000 THEN 'slow'
            ELSE 'dry' END AS reason
FROM quick"""

RACE_WET_STATS = f"""WITH {LATEST},
{QUICK},
{WET_STATS}
SELECT race_id, driver_number, driver, status, n_wet, n_dry, mean_wet_s, mean_dry_s, dnf FROM stats"""

WET_PACE_FACTORS = f"""WITH {LATEST},
{QUICK},
{WET_STATS},
{WET_FACTORS}
SELECT * FROM wet"""

WET_PACE_PREVIEW = f"""WITH {LATEST},
{QUICK},
{WET_STATS},
{WET_FACTORS}
SELECT series, season, driver, n_wet, exp_score, perf_score, wet_factor_adjusted FROM wet
QUALIFY row_number() OVER (PARTITION BY series, season ORDER BY driver) <= 5"""

DRIVER_PACE_LOOKUP = f"""WITH {LATEST},
{QUICK},
{PACE},
{WET_STATS},
{WET_FACTORS}
SELECT coalesce(p.series, w.series) AS series, coalesce(p.season, w.season) AS season,
       coalesce(p.driver, w.driver) AS driver, p.clean_air_pace_s, p.pace_rank, w.n_wet,
       w.wet_factor_adjusted AS wet_factor
FROM pace p FULL JOIN wet w ON p.series = w.series AND p.season = w.season AND p.driver = w.driver"""

ROUND_COVERAGE = """WITH c AS (
  SELECT race_id, count(DISTINCT lap_id) FILTER (WHERE session_type = 'R') AS race_laps,
         count(DISTINCT lap_id) FILTER (WHERE session_type = 'Q') AS quali_laps
  FROM laps GROUP BY race_id
)
SELECT s.race_id, s.series, s.season, s.round, coalesce(c.race_laps, 0) AS race_laps,
       coalesce(c.quali_laps, 0) AS quali_laps,
       CASE WHEN coalesce(c.race_laps, 0) > 0 THEN 'processed' ELSE 'skipped' END AS status
FROM schedule s LEFT JOIN c USING (race_id)"""

LAP_QUALITY_REPORT = f"""WITH {LATEST},
base AS (
  SELECT race_id, session_type, count(*) AS rows, count(DISTINCT lap_id) AS laps,
         min(recorded_at) AS first_at
  FROM laps GROUP BY ALL
),
dist AS (SELECT race_id, session_type, count(*) AS n FROM (SELECT DISTINCT * FROM laps) GROUP BY ALL),
corr AS (
  SELECT race_id, session_type, count(*) AS corrected_laps FROM (
    SELECT race_id, session_type, lap_id FROM laps GROUP BY ALL HAVING count(DISTINCT recorded_at) > 1
  ) GROUP BY ALL
),
miss AS (
  SELECT race_id, session_type,
         count(*) FILTER (WHERE lap_time_ms IS NULL) AS null_lap_time,
         count(*) FILTER (WHERE sector1_ms IS NULL OR sector2_ms IS NULL OR sector3_ms IS NULL) AS null_sector,
         count(*) FILTER (WHERE driver IS NULL) AS null_driver,
         count(*) FILTER (WHERE NOT is_accurate) AS inaccurate,
         count(*) FILTER (WHERE compound IS NULL) AS null_compound
  FROM latest GROUP BY ALL
),
late AS (
  SELECT l.race_id, l.session_type, count(*) FILTER (WHERE l.recorded_at > b.first_at + INTERVAL 6 HOUR) AS late_rows
  FROM laps l JOIN base b USING (race_id, session_type) GROUP BY ALL
)
SELECT b.race_id, b.session_type, b.rows, b.laps, b.rows - d.n AS exact_repeats,
       coalesce(c.corrected_laps, 0) AS corrected_laps,
       coalesce(m.null_lap_time, 0) AS null_lap_time, coalesce(m.null_sector, 0) AS null_sector,
       coalesce(m.null_driver, 0) AS null_driver, coalesce(m.inaccurate, 0) AS inaccurate,
       coalesce(m.null_compound, 0) AS null_compound, lt.late_rows
FROM base b JOIN dist d USING (race_id, session_type)
LEFT JOIN corr c USING (race_id, session_type)
LEFT JOIN miss m USING (race_id, session_type)
JOIN late lt USING (race_id, session_type)"""

DIMENSION_KEY_CHECK = """WITH k AS (
  SELECT 'schedule' AS table_name, 'race_id' AS key_name, coalesce(CAST(race_id AS VARCHAR), 'null') AS key_value
  FROM schedule
  UNION ALL
  SELECT 'schedule', 'series|season|round', concat_ws('|', coalesce(series, 'null'),
         coalesce(CAST(season AS VARCHAR), 'null'), coalesce(CAST(round AS VARCHAR), 'null')) FROM schedule
  UNION ALL
  SELECT 'roster', 'series|season|driver', concat_ws('|', coalesce(series, 'null'),
         coalesce(CAST(season AS VARCHAR), 'null'), coalesce(driver, 'null')) FROM roster
  UNION ALL
  SELECT 'team_points', 'series|season|team', concat_ws('|', coalesce(series, 'null'),
         coalesce(CAST(season AS VARCHAR), 'null'), coalesce(team, 'null')) FROM team_points
  UNION ALL
  SELECT 'venues', 'venue_id', coalesce(CAST(venue_id AS VARCHAR), 'null') FROM venues
)
SELECT table_name, key_name, key_value, count(*) AS rows FROM k GROUP BY ALL HAVING count(*) > 1"""

RACE_START_TIMES = f"""WITH {STARTS}
SELECT race_id, series, season, round, race_start FROM starts"""

PARSE_FORECASTS = f"""WITH {_parsed_steps('forecast_payloads')}
SELECT payload_id, race_id, fetched_at, pos, forecast_ts, pop, temp_c FROM steps"""

RACE_WEATHER_NEAREST = f"""WITH {NEAREST}
SELECT race_id, race_start, forecast_ts, gap_s, rain_probability, temperature_c FROM nearest"""

RACE_WEATHER_EXACT = f"""WITH {STARTS},
{LATEST_PAYLOAD},
{_parsed_steps('chosen_payloads')},
hit AS (
  SELECT s.race_id, st.pop, st.temp_c FROM starts s JOIN steps st
    ON st.race_id = s.race_id AND st.forecast_ts = s.day_0600
  QUALIFY row_number() OVER (PARTITION BY s.race_id ORDER BY st.pos) = 1
)
SELECT s.race_id, s.day_0600 AS target_ts, h.race_id IS NOT NULL AS matched,
       coalesce(h.pop, 0.0) AS rain_probability, coalesce(h.temp_c, 20.0) AS temperature_c
FROM starts s LEFT JOIN hit h USING (race_id)"""

PARSE_QUALIFYING_ENTRIES = f"""WITH {PARSED}
SELECT * FROM parsed"""

QUALIFYING_DNF_PENALTY = f"""WITH {PENALIZED}
SELECT * FROM penalized"""

QUALIFYING_SECTOR_SUMMARY = f"""WITH {LATEST},
{SUMMARY}
SELECT * FROM summary"""

TRAINING_LABELS = f"""WITH {LATEST},
{SUMMARY},
{PARSED},
hist AS (
  SELECT c.race_id, h.race_id AS history_race_id FROM schedule c
  LEFT JOIN schedule h ON h.series = c.series AND h.round = c.round AND h.season = c.season - 1
)
SELECT p.entry_id, p.race_id, p.driver, hist.history_race_id, s.mean_lap_s AS label_s
FROM parsed p LEFT JOIN hist USING (race_id)
LEFT JOIN summary s ON s.race_id = hist.history_race_id AND s.driver = p.driver
WHERE p.is_valid"""

SPLIT_TRAIN_TEST = f"""WITH {PENALIZED},
{SPLIT}
SELECT entry_id, race_id, split_rank <= race_test_rows AS is_test, race_rows, race_test_rows FROM split"""

TEAM_SCORES = """WITH best AS (SELECT series, season, max(points) AS mx FROM team_points GROUP BY ALL),
score AS (
  SELECT t.series, t.season, t.team, CASE WHEN b.mx <> 0 THEN t.points / b.mx END AS team_score
  FROM team_points t JOIN best b USING (series, season)
)
SELECT r.roster_id, r.series, r.season, r.driver, r.team, s.team_score
FROM roster r LEFT JOIN score s ON s.series = r.series AND s.season = r.season AND s.team = r.team"""

UNMATCHED_ENTRANTS = """WITH e AS (
  SELECT e.entry_id, e.race_id, s.series, s.season, e.driver FROM entries e LEFT JOIN schedule s USING (race_id)
),
m AS (
  SELECT e.*, r.team, r.driver IS NOT NULL AS on_roster,
         EXISTS (SELECT 1 FROM team_points t WHERE t.series = e.series AND t.season = e.season AND t.team = r.team)
           AS has_points
  FROM e LEFT JOIN roster r ON r.series = e.series AND r.season = e.season AND r.driver = e.driver
)
SELECT entry_id, race_id, series, season, driver, team,
       CASE WHEN NOT on_roster THEN 'not_on_roster' WHEN team IS NULL THEN 'no_team'
            ELSE 'team_not_in_points' END AS reason
FROM m WHERE NOT on_roster OR NOT has_points"""

ENTRANT_WEATHER = f"""WITH {NEAREST},
{PENALIZED}
SELECT p.entry_id, p.race_id, p.driver, n.rain_probability, n.temperature_c
FROM penalized p LEFT JOIN nearest n USING (race_id)"""

RAIN_ADJUSTED_QUALIFYING = f"""WITH {NEAREST},
{PENALIZED},
{LATEST},
{QUICK},
{WET_STATS},
{WET_FACTORS}
SELECT p.entry_id, p.race_id, p.driver, n.rain_probability, w.wet_factor_adjusted AS wet_factor,
       CASE WHEN n.rain_probability >= 0.75 THEN p.qualifying_s * coalesce(w.wet_factor_adjusted, 1.0)
            ELSE p.qualifying_s END AS adjusted_s
FROM penalized p JOIN schedule s USING (race_id)
LEFT JOIN nearest n USING (race_id)
LEFT JOIN wet w ON w.series = s.series AND w.season = s.season - 1 AND w.driver = p.driver"""

STANDARDIZE_FEATURES = f"""WITH {ENTRANTS},
{SPLIT},
r AS (
  SELECT st.*, sp.split_rank <= sp.race_test_rows AS is_test, coalesce(st.y, st.q) AS c
  FROM entrants st JOIN split sp USING (entry_id)
),
g AS (
  SELECT race_id, avg(q) AS mq, stddev_pop(q) AS sq, avg(c) AS mc, stddev_pop(c) AS sc
  FROM r WHERE NOT is_test GROUP BY race_id
)
SELECT r.entry_id, r.race_id, r.is_test,
       CASE WHEN g.sq > 0 THEN (r.q - g.mq) / g.sq WHEN g.sq = 0 THEN 0.0 END AS z_qualifying,
       CASE WHEN g.sc > 0 THEN (r.c - g.mc) / g.sc WHEN g.sc = 0 THEN 0.0 END AS z_label_proxy
FROM r LEFT JOIN g USING (race_id)"""

INGEST_LAPS = f"""WITH {LATEST},
filled AS (
  SELECT l.*, coalesce(l.driver, r.driver) AS filled_driver
  FROM latest l LEFT JOIN results r USING (race_id, driver_number)
)
SELECT f.lap_id, f.race_id, s.series, s.season, s.round, f.session_type, f.filled_driver AS driver,
       f.driver_number, f.lap_number, f.lap_time_ms / 1000.0 AS lap_s, f.sector1_ms / 1000.0 AS sector1_s,
       f.sector2_ms / 1000.0 AS sector2_s, f.sector3_ms / 1000.0 AS sector3_s, f.pit_in_ms / 1000.0 AS pit_in_s,
       f.pit_out_ms / 1000.0 AS pit_out_s, f.is_accurate, f.compound, f.recorded_at
FROM filled f JOIN schedule s USING (race_id)
WHERE f.filled_driver IS NOT NULL"""

UPSERT_LATE_LAPS = f"""WITH {LATEST},
d AS (SELECT lap_id, count(*) AS deliveries FROM laps GROUP BY lap_id)
SELECT l.lap_id, l.race_id, l.driver_number, l.lap_number, l.lap_time_ms, l.recorded_at, d.deliveries
FROM latest l JOIN d USING (lap_id)"""

STREAM_LAP_INGEST = f"""WITH ingested AS ({INGEST_LAPS})
SELECT lap_id, race_id, session_type, driver, driver_number, lap_number, lap_s, is_accurate, compound, recorded_at
FROM ingested"""

LIVE_DRIVER_PACE = f"""WITH {LATEST}
SELECT race_id, session_type, driver_number, count(*) AS laps, count(lap_time_ms) AS timed_laps,
       min(lap_time_ms) / 1000.0 AS best_lap_s, avg(lap_time_ms) / 1000.0 AS mean_lap_s,
       max(recorded_at) AS last_recorded_at
FROM latest GROUP BY ALL"""

LIVE_SESSION_FASTEST = f"""WITH {LATEST},
best AS (
  SELECT race_id, session_type, lap_time_ms AS fastest_ms, driver_number AS holder FROM latest
  WHERE lap_time_ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY race_id, session_type ORDER BY lap_time_ms, lap_id) = 1
)
SELECT b.race_id, b.session_type, b.fastest_ms / 1000.0 AS fastest_s, b.holder,
       1.07 * (b.fastest_ms / 1000.0) AS cutoff_s,
       (SELECT count(*) FROM latest l WHERE l.race_id = b.race_id AND l.session_type = b.session_type
          AND l.lap_time_ms * 100 < b.fastest_ms * 107) AS quick_laps
FROM best b"""

LIVE_WET_RACE_MONITOR = f"""WITH {LATEST},
r AS (SELECT *, {WET} AS is_wet FROM latest WHERE session_type = 'R')
SELECT race_id, count(*) AS laps, count(*) FILTER (WHERE is_wet) AS wet_laps,
       count(*) FILTER (WHERE is_wet) / count(*) AS wet_share,
       min(lap_number) FILTER (WHERE is_wet) AS first_wet_lap
FROM r GROUP BY race_id"""

RIDGE = f"""{ENTRANTS},
t AS (SELECT q, CASE WHEN is_dnf THEN 1.0 ELSE 0.0 END AS d, y FROM entrants WHERE y IS NOT NULL),
m AS (SELECT avg(q) AS mq, avg(d) AS md, avg(y) AS my FROM t),
s AS (
  SELECT sum((q - mq) * (q - mq)) + 1 AS a11, sum((q - mq) * (d - md)) AS a12, sum((d - md) * (d - md)) + 1 AS a22,
         sum((q - mq) * (y - my)) AS b1, sum((d - md) * (y - my)) AS b2
  FROM t, m
),
w AS (
  SELECT (a22 * b1 - a12 * b2) / (a11 * a22 - a12 * a12) AS w1, (a11 * b2 - a12 * b1) / (a11 * a22 - a12 * a12) AS w2
  FROM s
)"""

FIT_RIDGE = f"""WITH {RIDGE}
SELECT 'intercept' AS term, my - w1 * mq - w2 * md AS coefficient FROM w, m
UNION ALL SELECT 'qualifying_s', w1 FROM w
UNION ALL SELECT 'is_dnf', w2 FROM w"""

RIDGE_PREDICTIONS = f"""WITH {RIDGE}
SELECT st.entry_id, st.race_id, st.driver,
       (my - w1 * mq - w2 * md) + w1 * st.q + w2 * CASE WHEN st.is_dnf THEN 1.0 ELSE 0.0 END AS pred_s
FROM entrants st, w, m"""

COEFFICIENT_IMPORTANCE = f"""WITH {RIDGE},
c AS (SELECT 'qualifying_s' AS feature, abs(w1) AS importance FROM w UNION ALL SELECT 'is_dnf', abs(w2) FROM w)
SELECT feature, importance, CAST(row_number() OVER (ORDER BY importance DESC, feature) AS INTEGER) AS rank FROM c"""

REFERENCE_SQL: dict[str, str] = {
    "lap_quality_report": LAP_QUALITY_REPORT,
    "dimension_key_check": DIMENSION_KEY_CHECK,
    "parse_qualifying_entries": PARSE_QUALIFYING_ENTRIES,
    "qualifying_dnf_penalty": QUALIFYING_DNF_PENALTY,
    "qualifying_sector_summary": QUALIFYING_SECTOR_SUMMARY,
    "training_labels": TRAINING_LABELS,
    "split_train_test": SPLIT_TRAIN_TEST,
    "team_scores": TEAM_SCORES,
    "unmatched_entrants": UNMATCHED_ENTRANTS,
    "entrant_weather": ENTRANT_WEATHER,
    "rain_adjusted_qualifying": RAIN_ADJUSTED_QUALIFYING,
    "standardize_features": STANDARDIZE_FEATURES,
    "ingest_laps": INGEST_LAPS,
    "upsert_late_laps": UPSERT_LATE_LAPS,
    "incremental_pace_refresh": CLEAN_AIR_PACE,
    "stream_lap_ingest": STREAM_LAP_INGEST,
    "live_driver_pace": LIVE_DRIVER_PACE,
    "live_session_fastest": LIVE_SESSION_FASTEST,
    "live_wet_race_monitor": LIVE_WET_RACE_MONITOR,
}
