"""Reference SQL (DuckDB dialect) stating what the spending jobs return.

Each constant is a complete query over the input tables registered as
views under their own names. The tests run them in DuckDB and compare the
rows with the Spark jobs. The ledger grammar is restated here with window
functions over numbered lines, independently of the array-based parser.
"""

# White space as the parser trims it, and word characters of any script (RE2 syntax).
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_WORD = r"[\p{L}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Pc}\x{200c}\x{200d}:]"

_LATEST_CTE = """
latest_ledgers AS (
  SELECT owner_id, doc_id, text FROM (
    SELECT *, row_number() OVER (PARTITION BY owner_id, path ORDER BY uploaded_at DESC, doc_id DESC) AS rn
    FROM ledger_docs) WHERE rn = 1
),"""
_PARSED_CTE = rf"""
ledger_arr AS (
  SELECT owner_id, doc_id, string_split(replace(coalesce(text, ''), chr(13) || chr(10), chr(10)), chr(10)) AS arr
  FROM latest_ledgers
),
ledger_raw AS (
  SELECT owner_id, doc_id, unnest(arr) AS raw, unnest(generate_series(1, len(arr))) AS line_no FROM ledger_arr
),
ledger_flag AS (
  SELECT *, regexp_full_match(raw, '{_WS}*') AS blank,
         regexp_replace(raw, '^{_WS}+|{_WS}+$', '', 'g') AS t
  FROM ledger_raw
),
ledger_start AS (
  SELECT *, (NOT blank AND coalesce(lag(blank) OVER (PARTITION BY doc_id ORDER BY line_no), true)) AS is_start
  FROM ledger_flag
),
ledger_numbered AS (
  SELECT *, sum(CASE WHEN is_start THEN 1 ELSE 0 END) OVER (PARTITION BY doc_id ORDER BY line_no) AS block_no
  FROM ledger_start
),
ledger_blocks AS (
  SELECT doc_id, block_no,
         max(CASE WHEN is_start THEN line_no END) AS header_line,
         max(CASE WHEN is_start THEN t END) AS header,
         bool_or(contains(raw, 'Starting Balances')) AS opening
  FROM ledger_numbered WHERE block_no > 0 GROUP BY doc_id, block_no
),
ledger_tx AS (
  SELECT doc_id, block_no, header_line,
         try_strptime(regexp_extract(header, '^([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}){_WS}+(.*)$', 1), '%Y/%m/%d')::DATE AS date,
         regexp_replace(regexp_extract(header, '^([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}){_WS}+(.*)$', 2), '^{_WS}+|{_WS}+$', '', 'g') AS description
  FROM ledger_blocks
  WHERE NOT opening AND regexp_matches(header, '^([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}){_WS}+(.*)$')
),
ledger_cand AS (
  SELECT l.owner_id, l.doc_id, l.block_no, l.line_no, x.date, x.description, l.raw, l.t,
         regexp_extract(l.t, '^({_WORD}+){_WS}+₹([0-9.,]+)', 1) AS account,
         replace(regexp_extract(l.t, '^({_WORD}+){_WS}+₹([0-9.,]+)', 2), ',', '') AS num
  FROM ledger_numbered l JOIN ledger_tx x ON l.doc_id = x.doc_id AND l.block_no = x.block_no
  WHERE (x.date IS NULL AND l.line_no = x.header_line)
     OR (x.date IS NOT NULL AND l.line_no > x.header_line AND regexp_matches(l.t, '^({_WORD}+){_WS}+₹([0-9.,]+)'))
),
ledger_lines AS (
  SELECT owner_id, doc_id, block_no, line_no, date, description, raw,
         CASE WHEN regexp_full_match(num, '[0-9]+[.]?[0-9]{{0,2}}|[.][0-9]{{1,2}}') THEN TRY_CAST(num AS DECIMAL(18,2)) END AS amount,
         string_split(account, ':') AS parts,
         CASE WHEN date IS NULL THEN 'bad_date'
              WHEN len(string_split(account, ':')) >= 4 THEN 'too_many_levels'
              WHEN NOT regexp_full_match(num, '[0-9]+[.]?[0-9]{{0,2}}|[.][0-9]{{1,2}}')
                   OR TRY_CAST(num AS DECIMAL(18,2)) IS NULL THEN 'bad_amount' END AS reason
  FROM ledger_cand
),
postings AS (
  SELECT owner_id, doc_id, block_no, line_no, date, description, amount,
         parts[1] AS level1, parts[2] AS level2, parts[3] AS level3
  FROM ledger_lines WHERE reason IS NULL
),
spend AS (
  SELECT owner_id, doc_id, line_no, date, description,
         CASE WHEN level2 = 'Home' AND level3 = 'Loan' THEN CAST(amount * 0.5 AS DECIMAL(18,2)) ELSE amount END AS amount,
         level1, level2, level3
  FROM postings
  WHERE level1 IN ('Expenses', 'Assets') AND level2 IS DISTINCT FROM 'Banking'
),
default_spend AS (
  SELECT * FROM spend
  WHERE level2 IN ('Bike', 'Entertainment', 'Food', 'Vice', 'Subscriptions', 'Home', 'SelfCare')
    AND NOT ((level2, level3) IN (('Home', 'Furniture'), ('Tax', 'IncomeTax'), ('SelfCare', 'Gym'),
                                  ('Entertainment', 'DelhiSpa'), ('Vice', 'Stuff')))
)"""


LEDGER_LINES_CTE = _LATEST_CTE + _PARSED_CTE


def _with(body: str) -> str:
    return "WITH " + LEDGER_LINES_CTE.strip() + "\n" + body


LEDGER_POSTINGS_SQL = _with("SELECT * FROM postings")

LEDGER_REJECTS_SQL = _with(
    "SELECT owner_id, doc_id, line_no, raw, reason FROM ledger_lines WHERE reason IS NOT NULL")

POSTING_CALENDAR_COLUMNS_SQL = _with("""
SELECT doc_id, line_no, date, dayname(date) AS weekday, strftime(date, '%Y-%m-%d') AS day,
       strftime(date_trunc('week', date)::DATE, '%Y-%m-%d') || '/' ||
       strftime((date_trunc('week', date)::DATE + 6)::DATE, '%Y-%m-%d') AS week,
       strftime(date, '%Y-%m') AS month
FROM postings""")

SPEND_ONLY_SQL = _with("SELECT * FROM spend")

SPEND_WITHOUT_HOME_OR_LOAN_SQL = _with(
    "SELECT * FROM spend WHERE level2 IS DISTINCT FROM 'Home' AND level3 IS DISTINCT FROM 'Loan'")

SPEND_IN_CATEGORY_SQL = _with("SELECT * FROM spend WHERE level2 = 'Food'")

DEFAULT_SPEND_SQL = _with("SELECT * FROM default_spend")

SPEND_BREAKDOWN_SQL = _with("""
SELECT owner_id, strftime(date, '%Y-%m') AS period_label, level1, level2, level3, description, date,
       CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM default_spend GROUP BY ALL""")

SPEND_BY_LEVEL_SQL = _with("""
SELECT owner_id, strftime(date, '%Y-%m') AS period_label, level2 AS category, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM default_spend GROUP BY ALL""")

CATEGORY_DRILLDOWN_SQL = _with("""
SELECT owner_id, strftime(date, '%Y-%m') AS period_label, level3, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM default_spend WHERE level1 = 'Expenses' AND level2 = 'Food' GROUP BY ALL""")

SPEND_CATEGORIES_SQL = _with("""
SELECT owner_id, level2, CAST(row_number() OVER (PARTITION BY owner_id ORDER BY d, doc, ln) AS INTEGER) AS rank
FROM (SELECT owner_id, level2, arg_min(date, (date, doc_id, line_no)) AS d, arg_min(doc_id, (date, doc_id, line_no)) AS doc,
             arg_min(line_no, (date, doc_id, line_no)) AS ln
      FROM default_spend WHERE level2 IS NOT NULL GROUP BY owner_id, level2)""")

MONTHLY_CATEGORY_SPEND_SQL = _with("""
SELECT owner_id, strftime(date, '%Y-%m') AS month, level2, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM spend GROUP BY ALL""")

MONTHLY_SPEND_SQL = _with("""
SELECT owner_id, strftime(date, '%Y-%m') AS month, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM spend GROUP BY ALL""")

RECURRING_PAYMENTS_SQL = _with(""",
months AS (
  SELECT owner_id, level1, level2, level3, description, date_trunc('month', date) AS month, count(*) AS payments, sum(amount) AS amount
  FROM spend GROUP BY ALL
),
runs AS (
  SELECT *, month - to_months(CAST(row_number() OVER (PARTITION BY owner_id, level1, level2, level3, description ORDER BY month) AS INTEGER)) AS run
  FROM months
)
SELECT owner_id, level1, level2, level3, description, strftime(min(month), '%Y-%m') AS first_month, strftime(max(month), '%Y-%m') AS last_month,
       CAST(count(*) AS INTEGER) AS months, sum(payments) AS payments, CAST(sum(amount) AS DECIMAL(18,2)) AS total
FROM runs GROUP BY owner_id, level1, level2, level3, description, run HAVING count(*) >= 3""")

_BURN = """
monthly AS (
  SELECT owner_id, strftime(date, '%Y-%m') AS month, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
  FROM spend {where} GROUP BY ALL
),
burns AS (
  SELECT owner_id, month, amount AS spend,
         CAST(0.6 * amount + 0.3 * coalesce(lag(amount, 1) OVER w, 0) + 0.1 * coalesce(lag(amount, 2) OVER w, 0)
              AS DECIMAL(20,3)) AS burn
  FROM monthly WINDOW w AS (PARTITION BY owner_id ORDER BY month)
)"""

WEIGHTED_BURN_SQL = _with("," + _BURN.format(where="") + "\nSELECT * FROM burns")

CURRENT_BURN_SQL = _with("," + _BURN.format(where="WHERE date <= DATE '2025-06-30'") + """
SELECT owner_id, max(month) AS month, arg_max(burn, month) AS burn FROM burns GROUP BY owner_id""")

RUNWAY_REPORT_SQL = _with("," + _BURN.format(where="WHERE date <= DATE '2025-06-30'") + """,
cur AS (SELECT owner_id, max(month) AS month, CAST(arg_max(burn, month) AS DOUBLE) AS burn FROM burns GROUP BY owner_id),
worth AS (
  SELECT owner_id, arg_max(net_worth, (taken_on, snapshot_id)) AS net_worth FROM net_worth_snapshots
  WHERE taken_on <= DATE '2025-06-30' AND net_worth IS NOT NULL GROUP BY owner_id
)
SELECT c.owner_id, c.month, c.burn, w.net_worth, f.fraction,
       CASE WHEN c.burn = 0 THEN NULL ELSE CAST(w.net_worth AS DOUBLE) * f.fraction / c.burn END AS months,
       CASE WHEN c.burn = 0 THEN NULL ELSE CAST(w.net_worth AS DOUBLE) * f.fraction / c.burn / 12 END AS years
FROM cur c JOIN worth w USING (owner_id)
CROSS JOIN (VALUES (1.0::DOUBLE), (0.5::DOUBLE), (0.25::DOUBLE), (0.1::DOUBLE)) AS f(fraction)""")

DAILY_SPEND_CALLOUTS_SQL = _with(""",
daily AS (SELECT owner_id, date, CAST(sum(amount) AS DOUBLE) AS value FROM spend GROUP BY ALL),
stats AS (
  SELECT *, avg(value) OVER w AS rolling_mean, stddev_samp(value) OVER w AS rolling_sd, count(value) OVER w AS n
  FROM daily WINDOW w AS (PARTITION BY owner_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT owner_id, date, value, rolling_mean, rolling_sd,
       round_even((value - rolling_mean) / rolling_sd * 100, 0) / 100 AS z
FROM stats WHERE n >= 2 AND value > rolling_mean + 2 * rolling_sd""")

# Here every upload is parsed, not only the latest of each path.
MONTHLY_SPEND_CHANGES_SQL = """
WITH uploads AS (
  SELECT *, source || ' ' || doc_id AS upload,
         lag(source || ' ' || doc_id) OVER (PARTITION BY source, owner_id, path ORDER BY uploaded_at, doc_id) AS replaced
  FROM (SELECT 'ledger_docs' AS source, * FROM ledger_docs UNION ALL SELECT 'phone_ledgers', * FROM phone_ledgers)
),
latest_ledgers AS (SELECT owner_id, upload AS doc_id, text FROM uploads),""" + _PARSED_CTE + """,
amounts AS (
  SELECT doc_id AS upload, strftime(date, '%Y-%m') AS month, level2, sum(amount) AS amount FROM spend GROUP BY ALL
),
changes AS (
  SELECT source, doc_id, month, level2, owner_id, path, uploaded_at, CAST(sum(amount) AS DECIMAL(18,2)) AS change
  FROM (SELECT u.*, month, level2, amount FROM uploads u JOIN amounts a ON a.upload = u.upload
        UNION ALL SELECT u.*, month, level2, -amount FROM uploads u JOIN amounts a ON a.upload = u.replaced)
  GROUP BY ALL HAVING sum(amount) <> 0
)
SELECT *, CAST(sum(change) OVER (PARTITION BY source, owner_id, month, level2 ORDER BY uploaded_at, doc_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS total
FROM changes"""
