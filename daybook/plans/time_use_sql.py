"""Reference SQL (DuckDB dialect) stating what the time-use and topic jobs return."""

WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_TASK = rf"- \[x\] ([0-9]{{2}}):([0-9]{{2}}) - ([0-9]{{2}}):([0-9]{{2}})(?::|{WS})*(.*)$"


def strip_sql(x: str) -> str:
    """SQL trimming the same white space as the Spark parsers."""
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


NOTES_CTE = rf"""
latest_notes AS (
  SELECT owner_id, doc_id, file_name, text FROM (
    SELECT *, row_number() OVER (PARTITION BY owner_id, file_name ORDER BY modified_at DESC, doc_id DESC) AS rn
    FROM day_notes) WHERE rn = 1
),
dated_notes AS (
  SELECT owner_id, doc_id, text,
         try_strptime(regexp_extract(file_name, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[.]md$', 1), '%Y-%m-%d')::DATE AS date
  FROM latest_notes
),
note_arr AS (
  SELECT owner_id, doc_id, date, string_split(replace(coalesce(text, ''), chr(13) || chr(10), chr(10)), chr(10)) AS arr
  FROM dated_notes WHERE date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
),
note_lines AS (
  SELECT owner_id, doc_id, date, unnest(arr) AS raw, unnest(generate_series(1, len(arr))) AS line_no FROM note_arr
),
tasks AS (
  SELECT owner_id, doc_id, line_no, date, raw,
         CAST(regexp_extract(raw, '{_TASK}', 1) AS INTEGER) AS sh, CAST(regexp_extract(raw, '{_TASK}', 2) AS INTEGER) AS sm,
         CAST(regexp_extract(raw, '{_TASK}', 3) AS INTEGER) AS eh, CAST(regexp_extract(raw, '{_TASK}', 4) AS INTEGER) AS em,
         {strip_sql(f"regexp_replace(regexp_extract(raw, '{_TASK}', 5), '{WS}✅.*$', '')")} AS activity
  FROM note_lines WHERE regexp_matches(raw, '{_TASK}')
),
blocks AS (
  SELECT owner_id, doc_id, line_no, date, sh * 60 + sm AS start_min, eh * 60 + em AS end_min,
         CAST(((eh * 60 + em) - (sh * 60 + sm) + 1440) % 1440 AS INTEGER) AS duration_min, activity
  FROM tasks WHERE sh <= 23 AND eh <= 23 AND sm <= 59 AND em <= 59 AND activity <> ''
),
rules AS (SELECT DISTINCT ordinal, category, keyword FROM activity_rules),
classified AS (
  SELECT b.*, coalesce((
    SELECT arg_min(r.category, (r.ordinal, r.category)) FROM rules r
    WHERE contains(lower(b.activity), lower(r.keyword))), 'Other') AS category
  FROM blocks b
)"""


def _with(body: str) -> str:
    return "WITH " + NOTES_CTE.strip() + "\n" + body


_PRODUCTIVE = "('Workout', 'Work', 'Projects', 'Learning', 'Reading-Writing', 'Meditation', 'Chess', 'Reflection')"

DAY_NOTES_INGEST_SQL = _with("SELECT * FROM blocks")
CLASSIFY_ACTIVITIES_SQL = _with(
    "SELECT owner_id, doc_id, line_no, date, activity, duration_min, category FROM classified")
TIME_IN_GROUP_SQL = _with(
    f"SELECT owner_id, doc_id, line_no, date, activity, duration_min, category FROM classified WHERE category IN {_PRODUCTIVE}")
TIME_SPENT_REPORT_SQL = _with("""
SELECT owner_id, date, category, dayname(date) AS weekday, sum(duration_min) / 60.0 AS hours
FROM classified GROUP BY owner_id, date, category""")
DAY_TIMELINE_SQL = _with("""
SELECT owner_id, doc_id, line_no, date, start_min / 60.0 AS start_hour, duration_min / 60.0 AS length_hours,
       activity, category FROM classified""")
# Counts every minute of every block.
DAILY_TIME_COVERAGE_SQL = _with(""",
minutes AS (
  SELECT owner_id, date, start_min + unnest(range(duration_min)) AS minute FROM blocks
),
depths AS (
  SELECT owner_id, (date + CAST(minute // 1440 AS INTEGER))::DATE AS date, minute % 1440 AS minute, count(*) AS depth
  FROM minutes GROUP BY ALL
),
gaps AS (
  SELECT *, minute - 1 - coalesce(lag(minute) OVER (PARTITION BY owner_id, date ORDER BY minute), -1) AS gap FROM depths
)
SELECT owner_id, date, sum(depth) AS logged_min, count(*) AS covered_min, count(*) FILTER (depth > 1) AS double_min,
       1440 - count(*) AS untracked_min, greatest(max(gap), 1439 - max(minute)) AS longest_gap_min
FROM gaps GROUP BY owner_id, date""")
UNCLASSIFIED_LABELS_SQL = _with("""
SELECT activity, count(*) AS blocks, count(DISTINCT owner_id) AS owners, sum(duration_min) / 60.0 AS hours
FROM blocks b
WHERE NOT EXISTS (SELECT 1 FROM rules r WHERE r.keyword <> '' AND contains(lower(b.activity), lower(r.keyword)))
GROUP BY activity""")
SLEEP_DROP_CALLOUTS_SQL = _with(""",
daily AS (
  SELECT owner_id, date, sum(CASE WHEN category = 'Sleep' THEN duration_min ELSE 0 END) / 60.0 AS value
  FROM classified GROUP BY owner_id, date
),
stats AS (
  SELECT *, avg(value) OVER w AS rolling_mean, stddev_samp(value) OVER w AS rolling_sd, count(value) OVER w AS n
  FROM daily WINDOW w AS (PARTITION BY owner_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT owner_id, date, value, rolling_mean, rolling_sd, round_even((value - rolling_mean) / rolling_sd * 100, 0) / 100 AS z
FROM stats WHERE n >= 2 AND value < rolling_mean - 2 * rolling_sd""")

TOPIC_INGEST_SQL = rf"""
WITH arrs AS (
  SELECT owner_id, doc_id, string_split(replace(text, chr(13) || chr(10), chr(10)), chr(10)) AS arr FROM topic_notes
),
raw AS (SELECT owner_id, doc_id, unnest(arr) AS raw, unnest(generate_series(1, len(arr))) AS line_no FROM arrs),
flagged AS (
  SELECT *, {strip_sql('raw')} AS t, ({strip_sql('raw')} = '---') AS dash FROM raw
),
skips AS (
  SELECT *, coalesce(sum(CASE WHEN dash THEN 1 ELSE 0 END) OVER (
      PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 1 AS skipping
  FROM flagged
),
cleaned AS (
  SELECT owner_id, doc_id, line_no, {strip_sql("replace(replace(t, '[[', ''), ']]', '')")} AS u
  FROM skips WHERE NOT dash AND NOT skipping AND t <> ''
)
SELECT owner_id, doc_id, line_no, {strip_sql("regexp_replace(u, '^[0-9]+[.]', '')")} AS topic
FROM cleaned
WHERE NOT (starts_with(u, '#') OR starts_with(u, 'Pasted image') OR ends_with(u, 'png'))
  AND {strip_sql("regexp_replace(u, '^[0-9]+[.]', '')")} <> ''"""


# Compares all pairs of an owner's topics.
SIMILAR_TOPICS_SQL = f"""
WITH forms AS (
  SELECT DISTINCT owner_id, trim(regexp_replace(nfc_normalize(lower(nfc_normalize(topic))), '{WS}+', ' ', 'g')) AS topic
  FROM ({TOPIC_INGEST_SQL})
),
sets AS (SELECT owner_id, topic, list_distinct(regexp_extract_all(topic, '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS words FROM forms)
SELECT a.owner_id, a.topic AS topic_a, b.topic AS topic_b,
       len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity
FROM sets a JOIN sets b ON a.owner_id = b.owner_id AND a.topic < b.topic
WHERE len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) >= 0.6"""
