"""Reference SQL (DuckDB dialect) stating which daily measures move together."""

from daybook.plans.callouts_sql import SERIES_CTE
from daybook.plans.spending_sql import LEDGER_LINES_CTE
from daybook.plans.time_use_sql import NOTES_CTE
from daybook.plans.workouts_sql import HISTORY_CTE

HABIT_CORRELATIONS_SQL = "WITH " + ",".join([LEDGER_LINES_CTE, NOTES_CTE, HISTORY_CTE, SERIES_CTE]) + """,
measures AS (
  SELECT owner_id, date, 'spend' AS measure, CAST(sum(amount) AS DOUBLE) AS value FROM spend GROUP BY ALL
  UNION ALL
  SELECT owner_id, date, 'training', CAST(sum(weight_kg * reps) AS DOUBLE) FROM history GROUP BY ALL
  UNION ALL
  SELECT d.owner_id, d.date, 'hours ' || c.category, coalesce(sum(h.duration_min), 0) / 60.0
  FROM (SELECT DISTINCT owner_id, date FROM classified) d
  JOIN (SELECT DISTINCT owner_id, category FROM classified) c USING (owner_id)
  LEFT JOIN classified h ON h.owner_id = d.owner_id AND h.date = d.date AND h.category = c.category
  GROUP BY ALL
  UNION ALL
  SELECT owner_id, day, 'metric ' || metric, value FROM series
)
SELECT a.owner_id, a.measure AS measure_a, b.measure AS measure_b, count(*) AS days, round(corr(a.value, b.value), 9) AS correlation
FROM measures a JOIN measures b ON a.owner_id = b.owner_id AND a.date = b.date AND a.measure < b.measure
WHERE isfinite(a.value) AND isfinite(b.value)
GROUP BY ALL
HAVING count(*) >= 30 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)"""
