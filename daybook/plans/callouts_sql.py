"""Reference SQL (DuckDB dialect) stating what the callout jobs return."""

SERIES_CTE = """
series AS (
  SELECT owner_id, metric, day, v AS value FROM (
    SELECT owner_id, metric, day,
           arg_max({'v': CASE WHEN isnan(value) THEN NULL ELSE value END},
                   (recorded_at, CASE WHEN isnan(value) OR value IS NULL THEN 0 ELSE 1 END,
                    CASE WHEN isnan(value) THEN NULL ELSE value END)).v AS v
    FROM metric_days GROUP BY owner_id, metric, day)
  WHERE v IS NOT NULL
),
stats AS (
  SELECT *, avg(value) OVER w AS rolling_mean, stddev_samp(value) OVER w AS rolling_sd,
         CAST(count(value) OVER w AS INTEGER) AS frame_rows
  FROM series WINDOW w AS (PARTITION BY owner_id, metric ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)"""

# f(v): 1 decimal + M from a million, 1 decimal + K from a thousand, no decimals from 1, else 2 decimals.
_F = """(CASE WHEN {v} >= 1e6 THEN printf('%.1fM', {v} / 1e6) WHEN {v} >= 1e3 THEN printf('%.1fK', {v} / 1e3)
          WHEN {v} >= 1 THEN printf('%.0f', {v}) ELSE printf('%.2f', {v}) END)"""


def _f(v: str) -> str:
    return _F.format(v=v)


def _m() -> str:
    return "lower(replace(metric, '_', ' '))"


def _deviation(direction: str) -> str:
    word, op, sign = ("Spike in ", ">", "+") if direction == "spike" else ("Drop in ", "<", "-")
    bound = f"rolling_mean {sign} 2 * rolling_sd"
    cmp = f"value {op} {bound}"
    return f"""
SELECT owner_id, metric, day AS date, '{word}' || {_m()} AS "check",
       '{op} 2 standard deviation from L7 average ' || {_m()} AS condition,
       {_f('value')} || ' {op} ' || {_f(f'({bound})')} || ' (L7 avg: ' || {_f('rolling_mean')} ||
       ', L7 std dev: ' || {_f('rolling_sd')} || ')' AS more_info,
       value, round_even((value - rolling_mean) / rolling_sd * 100, 0) / 100 AS std_devs_away
FROM stats WHERE rolling_sd IS NOT NULL AND {cmp}"""


def _threshold(metric: str, op: str, threshold: float) -> str:
    text = f"{_m()} || ' {op} ' || {_f(f'CAST({threshold} AS DOUBLE)')}"
    return f"""
SELECT owner_id, metric, day AS date, {text} AS "check", {text} AS condition,
       'Current value: ' || {_f('value')} AS more_info, value, CAST(NULL AS DOUBLE) AS std_devs_away
FROM series WHERE metric = '{metric}' AND value {op} {threshold}"""


def _with(body: str) -> str:
    return "WITH " + SERIES_CTE.strip() + "\n" + body


ROLLING_STATS_SQL = _with(
    "SELECT owner_id, metric, day, value, rolling_mean, rolling_sd, frame_rows FROM stats")
SPIKE_CALLOUTS_SQL = _with(_deviation("spike"))
DROP_CALLOUTS_SQL = _with(_deviation("drop"))
THRESHOLD_CALLOUTS_SQL = _with(_threshold("daily_spend", ">", 5000))
_DEFAULT = f"({_deviation('spike')} UNION ALL {_deviation('drop')} UNION ALL {_threshold('daily_spend', '>', 5000)})"
CALLOUTS_LAST_WEEK_SQL = _with(
    f"SELECT * FROM {_DEFAULT} WHERE date BETWEEN DATE '2025-06-30' - 7 AND DATE '2025-06-30' - 1")
CALLOUTS_BUFFERED_SQL = _with(
    f"SELECT * FROM {_DEFAULT} WHERE date BETWEEN DATE '2025-06-30' - 10 AND DATE '2025-06-30' - 3")
CALLOUT_FEED_REPORT_SQL = _with(
    f"SELECT * FROM ({_deviation('spike')} UNION ALL {_deviation('drop')} UNION ALL "
    f"{_threshold('daily_spend', '>', 5000)} UNION ALL {_threshold('sleep_hours', '<', 5)}) "
    "ORDER BY date DESC, std_devs_away ASC NULLS LAST")


ROBUST_CALLOUTS_SQL = "WITH " + SERIES_CTE.strip() + """,
baselines AS (
  SELECT *, median(value) OVER w AS usual, mad(value) OVER w * 1.4826 AS deviation, count(*) OVER w AS n
  FROM series WHERE isfinite(value)
  WINDOW w AS (PARTITION BY owner_id, metric ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT owner_id, metric, day AS date, CASE WHEN value > usual THEN 'Spike in ' ELSE 'Drop in ' END || lower(replace(metric, '_', ' ')) AS "check",
       value, usual, deviation, round_even((value - usual) / deviation * 100, 0) / 100 AS deviations_away
FROM baselines WHERE n >= 5 AND deviation > 0 AND abs((value - usual) / deviation) > 3"""
