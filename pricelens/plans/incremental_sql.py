"""Reference SQL (DuckDB dialect) for the incremental-refresh jobs."""

from pricelens.plans.ingest_sql import SNAPSHOT_DATE_SQL
from pricelens.plans.weekly_sql import leaf_sql, parse_sql

_P = parse_sql("date")

SNAP_CTE = f"""
dated AS (SELECT *, {SNAPSHOT_DATE_SQL} AS snapshot_date FROM observations),
snap AS (SELECT * EXCLUDE (snapshot_date), {_P} AS parsed_date, snapshot_date FROM dated
         WHERE snapshot_date = (SELECT max(snapshot_date) FROM dated)),
dw AS (SELECT date_trunc('week', parsed_date)::DATE AS week_start, count(*) AS n_rows FROM snap
       WHERE parsed_date IS NOT NULL GROUP BY 1 ORDER BY n_rows DESC, week_start DESC LIMIT 1),
doc AS (SELECT * FROM dashboard_docs ORDER BY written_at DESC, doc_id DESC LIMIT 1),
stored AS (
  SELECT c.name AS category, try_cast(all_week_start_dates[i + 1] AS DATE) AS week_start,
         all_weeks[i + 1] AS year_week, c.weekly_median[i + 1] AS median_price
  FROM (SELECT *, unnest(range(len(all_weeks))) AS i
        FROM (SELECT unnest(categories) AS c, all_weeks, all_week_start_dates FROM doc))),
keyed AS (
  SELECT DISTINCT product_id, merchant, {_P} AS date, category_name, price FROM observations
  WHERE {_P} IS NOT NULL AND price IS NOT NULL),
keyed_cat AS (SELECT *, {leaf_sql('category_name')} AS category FROM keyed
              WHERE {leaf_sql('category_name')} IS NOT NULL),
acc AS (
  SELECT category, date_trunc('week', date)::DATE AS week_start,
         strftime(date_trunc('week', date)::DATE, '%G-W%V') AS year_week,
         median(price) AS median_price, count(*) AS n_rows, max(date) AS last_date
  FROM keyed_cat, dw WHERE date BETWEEN dw.week_start AND dw.week_start + 6 GROUP BY 1, 2, 3)
"""


def _with(body: str, cte: str = SNAP_CTE) -> str:
    return f"WITH {cte}\n{body}"


def _dense(cells: str, extra_weeks: str) -> str:
    """Every category of `cells` x every Monday between the first and last week of both inputs."""
    return f"""
SELECT k.category, g.w::DATE AS week_start, strftime(g.w::DATE, '%G-W%V') AS year_week, v.median_price
FROM (SELECT DISTINCT category FROM ({cells})) k
CROSS JOIN (SELECT unnest(generate_series(min(w)::TIMESTAMP, max(w)::TIMESTAMP, INTERVAL 7 DAY)) AS w
            FROM (SELECT week_start AS w FROM ({cells}) UNION ALL SELECT w FROM ({extra_weeks}))) g
LEFT JOIN (SELECT * FROM ({cells}) WHERE median_price IS NOT NULL) v
  ON v.category = k.category AND v.week_start = g.w::DATE"""


DEDUP_OBSERVATIONS = f"""
SELECT product_id, merchant, date, category_name, price, landed_at, source_file, name, promo, monimi_meiosi,
       unit, supplier_code
FROM (SELECT * EXCLUDE (date), {_P} AS date,
             row_number() OVER (PARTITION BY product_id, merchant, {_P}, category_name, price
                                ORDER BY landed_at, source_file NULLS FIRST, name NULLS FIRST,
                                         promo NULLS FIRST, monimi_meiosi NULLS FIRST, unit NULLS FIRST,
                                         supplier_code NULLS FIRST) AS rn
      FROM observations WHERE {_P} IS NOT NULL)
WHERE rn = 1"""

FRESHNESS_CHECK = _with("""
SELECT s.newest_snapshot_date, s.newest_data_date, st.state_date,
       coalesce(s.newest_data_date <= st.state_date, false) AS up_to_date
FROM (SELECT max(snapshot_date) AS newest_snapshot_date, max(parsed_date) AS newest_data_date FROM snap) s,
     (SELECT (SELECT try_cast(last_data_date AS DATE) FROM doc) AS state_date) st""")

DOMINANT_WEEK = _with("SELECT week_start, strftime(week_start, '%G-W%V') AS year_week, n_rows FROM dw")

DOMINANT_WEEK_ROWS = _with("""
SELECT snap.* EXCLUDE (snapshot_date) FROM snap, dw
WHERE parsed_date BETWEEN dw.week_start AND dw.week_start + 6""")

ACCUMULATE_WEEK = _with("SELECT * FROM acc")

IMPORT_DASHBOARD_STATE = _with("SELECT * FROM stored")

_UPSERT_CELLS = """
SELECT coalesce(s.category, u.category) AS category, coalesce(s.week_start, u.week_start) AS week_start,
       CASE WHEN u.category IS NOT NULL THEN u.median_price ELSE s.median_price END AS median_price
FROM stored s FULL OUTER JOIN acc u ON s.category = u.category AND s.week_start = u.week_start"""

UPSERT_WEEK = _with(_dense(_UPSERT_CELLS, "SELECT week_start AS w FROM acc"))

NEW_CATEGORIES = _with("""
SELECT category, median_price FROM acc a
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.category = a.category)""")

_BOOT_CELLS = """
SELECT category, date_trunc('week', date)::DATE AS week_start, median(price) AS median_price
FROM keyed_cat GROUP BY 1, 2"""

BOOTSTRAP_WEEKLY = _with(_dense(_BOOT_CELLS, "SELECT NULL::DATE AS w WHERE false"))

_TOUCHED = f"""
SELECT DISTINCT date_trunc('week', {_P})::DATE AS w FROM observations, doc
WHERE observations.landed_at > doc.written_at AND {_P} IS NOT NULL"""

_FRESH = f"""
SELECT category, date_trunc('week', date)::DATE AS week_start, median(price) AS median_price FROM keyed_cat k
WHERE EXISTS (SELECT 1 FROM ({_TOUCHED}) t WHERE t.w = date_trunc('week', k.date)::DATE) GROUP BY 1, 2"""

_REFRESH_CELLS = f"""
SELECT coalesce(s.category, u.category) AS category, coalesce(s.week_start, u.week_start) AS week_start,
       CASE WHEN u.category IS NOT NULL THEN u.median_price ELSE s.median_price END AS median_price
FROM stored s FULL OUTER JOIN ({_FRESH}) u ON s.category = u.category AND s.week_start = u.week_start"""

REFRESH_WEEKLY_STATE = _with(_dense(_REFRESH_CELLS, _TOUCHED))
