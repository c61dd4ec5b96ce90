"""Reference SQL (DuckDB dialect) for the weekly-series jobs.

Each constant states, independently of the Spark code, what the job of the
same name returns over the landed tables registered as views. The tests run
both and compare. Shared building blocks are composed into each statement.
"""

# Day-first date text to a date: one or two digit day and month, four digit year.
_PARSE = ("CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}$') "
          "THEN try_strptime({c}, '%d-%m-%Y')::DATE END")
# Leading and trailing Unicode white space, as in Java's (?U)\s.
_WS = r"[\t\n\x0B\f\r\x{85}\pZ]"
_LEAF = ("NULLIF(regexp_replace(regexp_extract({c}, '[^,]*$'), "
         "'^" + _WS.replace("{", "{{").replace("}", "}}") + "+|"
         + _WS.replace("{", "{{").replace("}", "}}") + "+$', '', 'g'), '')")


def parse_sql(column: str) -> str:
    return _PARSE.format(c=column)


def leaf_sql(column: str) -> str:
    return _LEAF.format(c=column)


def strip_sql(column: str) -> str:
    return f"regexp_replace({column}, '^{_WS}+|{_WS}+$', '', 'g')"


# Distinct data rows, parsed, with a leaf category: the analysis history.
HISTORY_CTE = f"""
distinct_rows AS (
  SELECT DISTINCT product_id, name, date, unit, category_name, category_codes, monimi_meiosi,
         promo, supplier_name, supplier_code, merchant, price
  FROM observations),
hist AS (
  SELECT * EXCLUDE (date), {parse_sql('date')} AS date, {leaf_sql('category_name')} AS category
  FROM distinct_rows
  WHERE {parse_sql('date')} IS NOT NULL AND price IS NOT NULL AND {leaf_sql('category_name')} IS NOT NULL)
"""

# Weekly medians, calendar metadata and the dense category x week grid.
SERIES_CTE = HISTORY_CTE + """,
weekly AS (
  SELECT category, date_trunc('week', date)::DATE AS week_start,
         strftime(date_trunc('week', date)::DATE, '%G-W%V') AS year_week,
         median(price) AS median_price, count(*) AS n_rows
  FROM hist GROUP BY 1, 2, 3),
bounds AS (SELECT min(week_start) AS first_ws, max(week_start) AS last_ws FROM weekly),
cal AS (
  SELECT w::DATE AS week_start, strftime(w::DATE, '%G-W%V') AS year_week,
         (datediff('day', first_ws, w::DATE) // 7)::INTEGER AS week_index
  FROM bounds, unnest(generate_series(first_ws::TIMESTAMP, last_ws::TIMESTAMP, INTERVAL 7 DAY)) AS g(w)),
meta AS (
  SELECT first_ws, last_ws, (datediff('day', first_ws, last_ws) // 7 + 1)::INTEGER AS n_weeks,
         (SELECT max(week_start) FROM weekly, bounds b WHERE week_start < b.last_ws) AS prev_ws,
         (SELECT c.week_start FROM cal c
           WHERE c.year_week = (strftime(last_ws, '%G')::INTEGER - 1)::VARCHAR || '-W' || strftime(last_ws, '%V')
         ) AS ly_ws
  FROM bounds),
cats AS (SELECT DISTINCT category FROM weekly),
dense AS (
  SELECT k.category, c.week_start, c.year_week, c.week_index, w.median_price
  FROM cats k CROSS JOIN cal c
  LEFT JOIN weekly w ON w.category = k.category AND w.week_start = c.week_start),
anchor AS (
  SELECT k.category,
         (SELECT median_price FROM weekly w, meta m WHERE w.category = k.category AND w.week_start = m.last_ws) AS cur,
         (SELECT median_price FROM weekly w, meta m WHERE w.category = k.category AND w.week_start = m.prev_ws) AS prev,
         (SELECT median_price FROM weekly w, meta m WHERE w.category = k.category AND w.week_start = m.ly_ws) AS ly
  FROM cats k),
wow AS (
  SELECT category, cur AS current_median, prev AS prev_median,
         (cur - prev) / NULLIF(prev, 0) * 100 AS pct_change
  FROM anchor WHERE cur IS NOT NULL AND prev IS NOT NULL),
yoy AS (
  SELECT category, cur AS current_median, ly AS last_year_median,
         (cur - ly) / NULLIF(ly, 0) * 100 AS pct_change
  FROM anchor WHERE cur IS NOT NULL AND ly IS NOT NULL),
base AS (
  SELECT d.category,
         CASE WHEN m.n_weeks >= 8 THEN median(d.median_price) FILTER (WHERE d.week_index < 8) END AS baseline,
         count(d.median_price) FILTER (WHERE d.week_index < 8)::INTEGER AS n_baseline_weeks
  FROM dense d, meta m GROUP BY d.category, m.n_weeks),
pct AS (
  SELECT d.category, d.week_start, d.year_week, d.week_index,
         (d.median_price - b.baseline) / NULLIF(b.baseline, 0) * 100 AS pct
  FROM dense d JOIN base b USING (category) WHERE d.week_index >= 8),
filled AS (
  SELECT category, week_start, week_index,
         last_value(median_price IGNORE NULLS) OVER (PARTITION BY category ORDER BY week_start
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_median
  FROM dense),
changes AS (
  SELECT category, week_start, week_index, filled_median,
         (filled_median / NULLIF(lag(filled_median) OVER (PARTITION BY category ORDER BY week_start), 0) - 1) * 100
           AS change
  FROM filled),
disp0 AS (
  SELECT category, change, median(change) OVER (PARTITION BY category) AS median_change
  FROM changes WHERE week_index >= 1 AND change IS NOT NULL),
disp AS (
  SELECT category, any_value(median_change) AS median_change, median(abs(change - median_change)) AS mad,
         greatest(median(abs(change - median_change)) * 1.4826, 0.5) AS scaled_mad
  FROM disp0 GROUP BY category),
z AS (
  SELECT k.category, w.pct_change AS wow_latest, d.median_change, d.scaled_mad,
         (w.pct_change - d.median_change) / d.scaled_mad AS zscore
  FROM cats k LEFT JOIN wow w USING (category) LEFT JOIN disp d USING (category)),
last_med AS (SELECT d.category, d.median_price AS last_median FROM dense d, meta m WHERE d.week_start = m.last_ws),
cagr AS (
  SELECT b.category, b.baseline, l.last_median,
         CASE WHEN m.n_weeks < 8 THEN NULL
              WHEN datediff('day', m.first_ws + INTERVAL 49 DAY, m.last_ws) = 0 THEN 0.0
              ELSE (pow(l.last_median / NULLIF(b.baseline, 0),
                        1.0 / (datediff('day', m.first_ws + INTERVAL 49 DAY, m.last_ws) / 365.0)) - 1) * 100
         END AS cagr
  FROM base b JOIN last_med l USING (category), meta m)
"""


def _with(body: str, cte: str = SERIES_CTE) -> str:
    return f"WITH {cte}\n{body}"


WEEKLY_MEDIAN = _with("SELECT * FROM weekly", HISTORY_CTE + """,
weekly AS (
  SELECT category, date_trunc('week', date)::DATE AS week_start,
         strftime(date_trunc('week', date)::DATE, '%G-W%V') AS year_week,
         median(price) AS median_price, count(*) AS n_rows
  FROM hist GROUP BY 1, 2, 3)""")

WITH_CALENDAR = f"""
SELECT product_id, {parse_sql('date')} AS date, {leaf_sql('category_name')} AS category,
       date_trunc('week', {parse_sql('date')})::DATE AS week_start,
       strftime({parse_sql('date')}, '%G-W%V') AS year_week, price
FROM observations
WHERE {parse_sql('date')} IS NOT NULL AND {leaf_sql('category_name')} IS NOT NULL
"""

CALENDAR_METADATA = _with("""
SELECT first_ws AS first_week_start, last_ws AS last_week_start, n_weeks,
       strftime(last_ws, '%G-W%V') AS last_week, strftime(prev_ws, '%G-W%V') AS prev_week,
       prev_ws AS prev_week_start, ly_ws AS last_year_week_start,
       strftime(ly_ws, '%G-W%V') AS last_year_week
FROM meta""")

DENSE_WEEKLY_SERIES = _with("SELECT category, week_start, year_week, week_index, median_price FROM dense")

MISSING_WEEKS = _with("""
SELECT week_start, year_week FROM cal
WHERE week_start NOT IN (SELECT week_start FROM weekly)""")

SNAPSHOT_COVERAGE = _with(f"""
SELECT (SELECT count(*) FROM observations) AS n_rows,
       (SELECT count(*) FROM observations) - (SELECT count(*) FROM distinct_rows) AS n_duplicates,
       (SELECT count(*) FROM distinct_rows WHERE {parse_sql('date')} IS NULL) AS n_bad_dates,
       (SELECT count(*) FROM hist) AS n_history,
       (SELECT count(DISTINCT category) FROM hist) AS n_categories,
       (SELECT n_weeks FROM meta) AS n_weeks,
       (SELECT first_ws FROM meta) AS first_week_start,
       (SELECT last_ws FROM meta) AS last_week_start,
       (SELECT max({parse_sql('date')}) FROM observations) AS last_data_date""")

WEEK_OVER_WEEK = _with("SELECT * FROM wow")
YEAR_OVER_YEAR = _with("SELECT * FROM yoy")
BASELINE_MEDIAN = _with("SELECT * FROM base")
PCT_FROM_BASELINE = _with("SELECT category, week_start, year_week, pct FROM pct")
TYPICAL_CHANGE = _with("""
SELECT k.category, (SELECT median(pct) FROM pct p WHERE p.category = k.category) AS pct_typical FROM cats k""")
CAGR_FROM_BASELINE = _with("SELECT * FROM cagr")
WEEKLY_CHANGES = _with("SELECT category, week_start, filled_median, change FROM changes WHERE week_index >= 1")
CHANGE_DISPERSION = _with("SELECT * FROM disp")
ROBUST_ZSCORE = _with("SELECT * FROM z")
WOW_SUMMARY = _with("""
SELECT count(*) FILTER (WHERE pct_change > 0) AS increase,
       count(*) FILTER (WHERE pct_change < 0) AS decrease,
       count(*) FILTER (WHERE pct_change = 0) AS unchanged
FROM wow""")

_R1 = "printf('%.1f', {c})::DOUBLE + 0.0"
_R2 = "printf('%.2f', {c})::DOUBLE + 0.0"

TOP_WOW = _with(f"""
SELECT rank, category AS name, {_R1.format(c='pct_change')} AS pct_change,
       {_R2.format(c='current_median')} AS current_median, {_R2.format(c='prev_median')} AS prev_median
FROM (SELECT *, row_number() OVER (ORDER BY pct_change DESC, category) AS rank FROM wow
      WHERE pct_change IS NOT NULL) WHERE rank <= 5""")

TOP_YOY = _with(f"""
SELECT rank, category AS name, {_R1.format(c='pct_change')} AS pct_change,
       {_R2.format(c='current_median')} AS current_median,
       {_R2.format(c='last_year_median')} AS last_year_median
FROM (SELECT *, row_number() OVER (ORDER BY pct_change DESC, category) AS rank FROM yoy
      WHERE pct_change IS NOT NULL) WHERE rank <= 5""")

TOP_ANOMALIES = _with(f"""
SELECT rank, t.category AS name, {_R2.format(c='zscore')} AS zscore, {_R1.format(c='wow_latest')} AS wow_pct,
       {_R2.format(c='a.cur')} AS current_median, {_R2.format(c='a.prev')} AS prev_median
FROM (SELECT *, row_number() OVER (ORDER BY zscore DESC, category) AS rank FROM z
      WHERE zscore IS NOT NULL) t JOIN anchor a USING (category) WHERE rank <= 5""")

SERIES_ARRAYS = _with(f"""
SELECT k.category,
       (SELECT list({_R2.format(c='median_price')} ORDER BY week_start) FROM dense d
         WHERE d.category = k.category) AS weekly_median,
       coalesce((SELECT list({_R1.format(c='pct')} ORDER BY week_start) FROM pct p
         WHERE p.category = k.category), []) AS pct_from_baseline
FROM cats k""")

_MONTHLY = """
SELECT category, ((year(date) - 1970) * 12 + month(date) - 1)::INTEGER AS month_num,
       date_trunc('month', date)::DATE AS month_start, {agg} AS {name}, count(*) AS n_rows
FROM hist GROUP BY 1, 2, 3"""

MONTHLY_MEDIAN_PRICE = _with(_MONTHLY.format(agg="median(price)", name="median_price"), HISTORY_CTE)
MONTHLY_MEAN_PRICE = _with(_MONTHLY.format(agg="sum(price::DECIMAL(30,12))::DOUBLE / count(price)", name="mean_price"), HISTORY_CTE)

MONTHLY_FROM_WEEKLY = _with("""
SELECT category, ((year(week_start) - 1970) * 12 + month(week_start) - 1)::INTEGER AS month_num,
       median(median_price) AS median_price, count(*) AS n_weeks
FROM weekly GROUP BY 1, 2""")

_TREND = """
SELECT category, count(*)::INTEGER AS n_months,
       CASE WHEN count(*) >= {m} THEN CASE WHEN min(y) = max(y) THEN 0.0 ELSE regr_slope(y, x) END END
         AS slope_per_month,
       CASE WHEN count(*) >= {m} AND min(y) <> max(y) THEN regr_r2(y, x) END AS r_squared
FROM ({points}) GROUP BY category"""

_POINTS_RAW = ("SELECT category, ((year(date) - 1970) * 12 + month(date) - 1)::DOUBLE AS x, "
               "median(price) AS y FROM hist GROUP BY 1, 2")
_POINTS_MEAN = ("SELECT category, ((year(date) - 1970) * 12 + month(date) - 1)::DOUBLE AS x, "
                "(sum(price::DECIMAL(30,12))::DOUBLE / count(price)) AS y FROM hist GROUP BY 1, 2")
_POINTS_WEEKLY = ("SELECT category, ((year(week_start) - 1970) * 12 + month(week_start) - 1)::DOUBLE AS x, "
                  "median(median_price) AS y FROM weekly GROUP BY 1, 2")

LINEAR_TREND = _with(_TREND.format(m=3, points=_POINTS_RAW), HISTORY_CTE)
LINEAR_TREND_MEANS = _with(_TREND.format(m=2, points=_POINTS_MEAN), HISTORY_CTE)
LINEAR_TREND_FROM_WEEKLY = _with(_TREND.format(m=3, points=_POINTS_WEEKLY))

CATEGORY_STATS = _with(f"""
SELECT k.category,
       {_R2.format(c='c.cagr')} AS cagr,
       round_even(t.slope_per_month * 10000, 0) / 10000 + 0.0 AS slope_per_month,
       round_even(t.r_squared * 1000, 0) / 1000 + 0.0 AS r_squared,
       CASE WHEN lp.pct > 0 THEN 'Αύξηση' WHEN lp.pct < 0 THEN 'Μείωση' ELSE 'Αμετάβλητη' END AS direction,
       {_R1.format(c='lp.pct')} AS pct_from_baseline,
       {_R1.format(c='tc.pct_typical')} AS pct_typical,
       {_R2.format(c='z.zscore')} AS zscore,
       {_R1.format(c='z.wow_latest')} AS wow_latest
FROM cats k
LEFT JOIN cagr c USING (category)
LEFT JOIN ({_TREND.format(m=3, points=_POINTS_RAW)}) t USING (category)
LEFT JOIN (SELECT p.category, p.pct FROM pct p, meta m WHERE p.week_start = m.last_ws) lp USING (category)
LEFT JOIN (SELECT category, median(pct) AS pct_typical FROM pct GROUP BY category) tc USING (category)
LEFT JOIN z USING (category)""")

WEEKLY_PRICE_COUNTS = f"""
WITH {HISTORY_CTE},
counts AS (SELECT category, date_trunc('week', date)::DATE AS week_start, price, count(*) AS n_rows FROM hist GROUP BY ALL)
SELECT *, sum(n_rows) OVER (PARTITION BY category, week_start ORDER BY price)::BIGINT AS n_rows_up_to FROM counts"""
