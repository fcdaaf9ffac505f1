"""Reference SQL (DuckDB dialect) stating what the workout jobs return."""

from daybook.plans.time_use_sql import WS, strip_sql

HISTORY_CTE = """
history AS (
  SELECT w.owner_id, s.workout_id, s.set_id, w.workout_date AS date, w.muscle_group, s.exercise_name,
         s.set_number, s.weight_kg, s.reps, s.notes
  FROM workout_sets s JOIN workouts w ON s.workout_id = w.workout_id
)"""

WORKOUT_HISTORY_SQL = "WITH " + HISTORY_CTE.strip() + "\nSELECT * FROM history"

TRAINING_FREQUENCY_SQL = "WITH " + HISTORY_CTE.strip() + """
SELECT owner_id, date_trunc('week', date)::DATE AS week, muscle_group, count(*) AS sets
FROM history GROUP BY ALL"""

DUPLICATE_LOG_SUBMISSIONS_SQL = """
SELECT owner_id, log_date, min(log_id) AS first_log_id, count(*) AS submissions,
       min(submitted_at) AS first_at, max(submitted_at) AS last_at
FROM workout_logs GROUP BY owner_id, log_date, text HAVING count(*) >= 2"""

WEEKLY_TRAINING_STREAKS_SQL = """
WITH weeks AS (
  SELECT DISTINCT owner_id, date_trunc('week', workout_date)::DATE AS week FROM workouts
  WHERE workout_date <= DATE '2025-06-30'
),
grouped AS (
  SELECT owner_id, week,
         (week - DATE '1970-01-05') // 7 - row_number() OVER (PARTITION BY owner_id ORDER BY week) AS grp
  FROM weeks
),
runs AS (
  SELECT owner_id, grp, CAST(count(*) AS INTEGER) AS len, min(week) AS first, max(week) AS last
  FROM grouped GROUP BY owner_id, grp
)
SELECT owner_id, max(len) AS longest, arg_max(first, (len, -epoch(first))) AS longest_start,
       CAST(max(CASE WHEN last >= date_trunc('week', DATE '2025-06-30')::DATE - 7 THEN len ELSE 0 END) AS INTEGER) AS current
FROM runs GROUP BY owner_id"""

APPROX_TOP_EXERCISES_SQL = """
SELECT exercise_name, count(*) AS est_sets, count(*) / (SELECT count(*) FROM workout_sets) AS share
FROM workout_sets GROUP BY exercise_name
HAVING count(*) >= 0.01 * (SELECT count(*) FROM workout_sets)"""

# Canonical names: every distinct raw name scored against every vocabulary name (31 rows).
CANONICAL_CTE = r"""
raw_names AS (
  SELECT exercise_name, count(*) AS uses,
         trim(regexp_replace(lower(exercise_name), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS a
  FROM workout_sets GROUP BY exercise_name
),
vocab AS (
  SELECT ordinal, name, trim(regexp_replace(lower(name), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS b FROM exercise_vocab
),
pairs AS (
  SELECT r.exercise_name, r.uses, v.ordinal, v.name, r.a, v.b,
         array_to_string(list_sort(string_split(r.a, ' ')), ' ') AS sa,
         array_to_string(list_sort(string_split(v.b, ' ')), ' ') AS sb
  FROM raw_names r CROSS JOIN vocab v
),
scored AS (
  SELECT *, greatest(
      CASE WHEN greatest(length(a), length(b)) = 0 THEN 0
           ELSE (100 * (greatest(length(a), length(b)) - levenshtein(a, b))) // greatest(length(a), length(b)) END,
      95 * (CASE WHEN greatest(length(sa), length(sb)) = 0 THEN 0
                 ELSE (100 * (greatest(length(sa), length(sb)) - levenshtein(sa, sb))) // greatest(length(sa), length(sb)) END) // 100,
      CASE WHEN length(a) > 0 AND length(b) > 0 AND (contains(a, b) OR contains(b, a)) THEN 90 ELSE 0 END) AS score
  FROM pairs
),
canonical AS (
  SELECT exercise_name, any_value(uses) AS uses, arg_max(name, (score, -ordinal)) AS canonical,
         CAST(max(score) AS INTEGER) AS score
  FROM scored GROUP BY exercise_name
),
enriched AS (
  SELECT h.owner_id, h.set_id, h.date, date_trunc('week', h.date)::DATE AS week, h.muscle_group,
         c.canonical AS exercise_name, h.set_number, h.weight_kg, h.reps,
         CAST(h.weight_kg * h.reps AS DECIMAL(10,2)) AS volume
  FROM history h JOIN canonical c ON h.exercise_name = c.exercise_name
)"""

_WITH_CANONICAL = "WITH " + HISTORY_CTE.strip() + ",\n" + CANONICAL_CTE.strip() + "\n"

CANONICALIZE_NAMES_SQL = _WITH_CANONICAL + "SELECT exercise_name, canonical, score FROM canonical"

UNKNOWN_EXERCISE_NAMES_SQL = _WITH_CANONICAL + (
    "SELECT exercise_name, canonical, score, uses AS sets FROM canonical WHERE score < 80")

ENRICH_SETS_SQL = _WITH_CANONICAL + "SELECT * FROM enriched"

VOLUME_PROGRESSION_SQL = _WITH_CANONICAL + """
SELECT owner_id, date, week, muscle_group, exercise_name, max(weight_kg) AS max_weight, CAST(sum(reps) AS BIGINT) AS total_reps,
       CAST(sum(volume) AS DECIMAL(20,2)) AS total_volume, max(set_number) AS max_set
FROM enriched GROUP BY ALL"""

WEEKLY_MUSCLE_VOLUME_SQL = _WITH_CANONICAL + """
SELECT owner_id, muscle_group, week, CAST(sum(volume) AS DECIMAL(20,2)) AS volume FROM enriched GROUP BY ALL"""

PERSONAL_BESTS_SQL = _WITH_CANONICAL + """
SELECT owner_id, exercise_name, max(weight_kg) AS best_weight,
       arg_max(date, (weight_kg, -epoch(date), reps)) AS first_date,
       arg_max(reps, (weight_kg, -epoch(date), reps)) AS reps_at_best
FROM enriched WHERE reps >= 1 GROUP BY owner_id, exercise_name"""

# Workout logs parsed line by line with list functions (one row per set of a valid log).
_NOTE = r"\((.*?)\)"
_WEIGHT = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"
_REPS = r"[+-]?[0-9]+"
PARSED_SETS_CTE = rf"""
log_arr AS (
  SELECT owner_id, log_id, log_date, submitted_at,
         string_split(replace(text, chr(13) || chr(10), chr(10)), chr(10)) AS arr FROM workout_logs
),
log_lines AS (
  SELECT owner_id, log_id, log_date, submitted_at, {strip_sql('arr[1]')} AS muscle_group,
         unnest(arr[2:]) AS raw, unnest(generate_series(2, len(arr))) AS line_no
  FROM log_arr
),
split_lines AS (
  SELECT *, {strip_sql(f"regexp_extract(raw, '{_NOTE}', 1)")} AS notes,
         string_split({strip_sql(f"regexp_replace(raw, '{_NOTE}', '', 'g')")}, ' - ') AS parts
  FROM log_lines WHERE NOT regexp_full_match(raw, '{WS}*')
),
lists AS (
  SELECT *, len(parts) AS n_parts, {strip_sql('parts[1]')} AS exercise_name,
         list_transform(string_split(parts[2], ','), lambda x: {strip_sql('x')}) AS w_txt,
         lower({strip_sql('parts[3]')}) = 'usual' AS is_usual,
         list_transform(string_split({strip_sql('parts[3]')}, ','), lambda x: {strip_sql('x')}) AS r_txt
  FROM split_lines
),
checked AS (
  SELECT *, list_transform(w_txt, lambda x: TRY_CAST(x AS DECIMAL(5,2))) AS weights,
         CASE WHEN is_usual THEN (CASE len(w_txt) WHEN 4 THEN [15, 12, 10, 8] WHEN 3 THEN [15, 12, 10] END)
              ELSE list_transform(r_txt, lambda x: TRY_CAST(x AS INTEGER)) END AS reps
  FROM lists
),
reasons AS (
  SELECT *, CASE
      WHEN n_parts <> 3 THEN 'bad_parts'
      WHEN NOT list_bool_and(list_transform(w_txt, lambda x: regexp_full_match(x, '{_WEIGHT}'))) THEN 'bad_weight'
      WHEN is_usual AND len(w_txt) NOT IN (3, 4) THEN 'bad_usual'
      WHEN NOT is_usual AND NOT list_bool_and(list_transform(r_txt, lambda x: regexp_full_match(x, '{_REPS}'))) THEN 'bad_reps'
      WHEN len(reps) <> len(w_txt) THEN 'count_mismatch'
      WHEN NOT list_bool_and(list_transform(w_txt, lambda x: coalesce(TRY_CAST(x AS DECIMAL(5,2)) = TRY_CAST(x AS DECIMAL(38,10)), false)))
           THEN 'weight_overflow'
      WHEN list_contains(list_transform(reps, lambda x: x IS NULL), true) THEN 'bad_reps' END AS reason
  FROM checked
),
good_logs AS (
  SELECT log_id FROM reasons GROUP BY log_id HAVING count(reason) = 0
),
parsed_sets AS (
  SELECT owner_id, log_id, log_date AS date, line_no, muscle_group, exercise_name,
         CAST(set_number AS INTEGER) AS set_number, w AS weight_kg, r AS reps,
         CAST(w * r AS DECIMAL(10,2)) AS volume, notes, submitted_at
  FROM (
    SELECT *, unnest(weights) AS w, unnest(reps) AS r, generate_subscripts(weights, 1) AS set_number
    FROM reasons WHERE log_date IS NOT NULL AND log_id IN (SELECT log_id FROM good_logs))
)"""

_WITH_SETS = "WITH " + PARSED_SETS_CTE.strip() + "\n"

WORKOUT_LOG_INGEST_SQL = _WITH_SETS + (
    "SELECT owner_id, log_id, date, line_no, muscle_group, exercise_name, set_number, weight_kg, reps, volume, notes "
    "FROM parsed_sets")

APPEND_SETS_SQL = _WITH_SETS + (
    "SELECT owner_id, log_id, date, line_no, exercise_name, set_number, weight_kg, reps, volume FROM parsed_sets")



def _mean2(cents: str) -> str:
    """Mean of an integer column in hundredths, rounded half to even, as a double (exact integer arithmetic)."""
    q, r, n = f"(sum({cents}) // count(*))", f"(sum({cents}) % count(*))", "count(*)"
    up = f"(CASE WHEN 2 * {r} > {n} OR (2 * {r} = {n} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"CAST({q} + {up} AS DOUBLE) / 100"


EXERCISE_SUMMARY_SQL = _WITH_SETS + f"""
SELECT owner_id, exercise_name,
       {_mean2('CAST(volume * 100 AS HUGEINT)')} AS volume_mean, CAST(max(volume) AS DOUBLE) AS volume_max,
       CAST(sum(volume) AS DOUBLE) AS volume_sum, {_mean2('CAST(weight_kg * 100 AS HUGEINT)')} AS weight_mean,
       CAST(max(weight_kg) AS DOUBLE) AS weight_max, {_mean2('CAST(reps AS HUGEINT) * 100')} AS reps_mean,
       CAST(sum(reps) AS BIGINT) AS reps_sum
FROM parsed_sets GROUP BY owner_id, exercise_name"""

EXERCISE_PROGRESS_SQL = _WITH_SETS + """
SELECT owner_id, date, avg(CAST(volume AS DOUBLE)) AS volume_mean, max(volume) AS volume_max, max(weight_kg) AS weight_max,
       CAST(sum(reps) AS BIGINT) AS reps_sum
FROM parsed_sets WHERE exercise_name = 'Bench press' GROUP BY owner_id, date"""
