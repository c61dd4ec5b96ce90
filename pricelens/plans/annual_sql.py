"""Reference SQL (DuckDB dialect) for the annual-analysis jobs."""

from pricelens.plans.weekly_sql import HISTORY_CTE


def _rs(expr: str, digits: int) -> str:
    """Round x * 10^n half to even, then divide."""
    scale = 10 ** digits
    return f"(round_even(({expr}) * {scale}, 0) / {scale} + 0.0)"


def _dir(expr: str) -> str:
    return (f"CASE WHEN {expr} > 0 THEN 'Αύξηση' WHEN {expr} < 0 THEN 'Μείωση' "
            f"WHEN {expr} = 0 THEN 'Αμετάβλητη' END")


ANNUAL_CTE = HISTORY_CTE + f""",
wide AS (
  SELECT category,
         median(price) FILTER (WHERE year(date) = 2024) AS m2024,
         median(price) FILTER (WHERE year(date) = 2025) AS m2025,
         median(price) FILTER (WHERE year(date) = 2026) AS m2026
  FROM hist GROUP BY category),
chg AS (
  SELECT *, {_rs('(m2026 - m2025) / NULLIF(m2025, 0) * 100', 1)} AS pct_change_25_26,
            {_rs('(m2026 - m2024) / NULLIF(m2024, 0) * 100', 1)} AS pct_change_24_26
  FROM wide),
chg2 AS (
  SELECT *, {_dir('pct_change_25_26')} AS direction_25_26, {_dir('pct_change_24_26')} AS direction_24_26
  FROM chg),
cagr_raw AS (
  SELECT category, (pow(m2026 / NULLIF(m2024, 0), 0.5) - 1) * 100 AS c FROM wide),
trend AS (
  SELECT category, count(*) AS n_months,
         CASE WHEN count(*) >= 2 THEN CASE WHEN min(y) = max(y) THEN 0.0 ELSE regr_slope(y, x) END END AS slope,
         CASE WHEN count(*) >= 2 AND min(y) <> max(y) THEN regr_r2(y, x) END AS r2
  FROM (SELECT category, ((year(date) - 1970) * 12 + month(date) - 1)::DOUBLE AS x, (sum(price::DECIMAL(30,12))::DOUBLE / count(price)) AS y
        FROM hist GROUP BY 1, 2) GROUP BY category),
report AS (
  SELECT c.category, m2024, m2025, m2026, pct_change_25_26, pct_change_24_26, direction_25_26,
         direction_24_26, {_rs('r.c', 2)} AS cagr, {_rs('t.slope', 4)} AS slope_per_month,
         {_rs('t.r2', 3)} AS r_squared
  FROM chg2 c JOIN cagr_raw r USING (category) JOIN trend t USING (category))
"""


def _with(body: str, cte: str = ANNUAL_CTE) -> str:
    return f"WITH {cte}\n{body}"


ANNUAL_MEDIAN = _with("""
SELECT category, year(date)::INTEGER AS year, median(price) AS median_price, count(*) AS n_rows
FROM hist GROUP BY 1, 2""")

ANNUAL_MEDIAN_WIDE = _with("SELECT category, m2024, m2025, m2026 FROM wide")

MEAN_MEDIAN_GAP = _with(f"""
SELECT year, category, mean_price, median_price, {_rs('d', 1)} AS diff_pct,
       row_number() OVER (ORDER BY d DESC NULLS LAST, year, category) AS rank
FROM (SELECT year(date)::INTEGER AS year, category, (sum(price::DECIMAL(30,12))::DOUBLE / count(price)) AS mean_price, median(price) AS median_price,
             ((sum(price::DECIMAL(30,12))::DOUBLE / count(price)) - median(price)) / NULLIF(median(price), 0) * 100 AS d
      FROM hist GROUP BY 1, 2)""")

ANNUAL_CHANGE = _with("""
SELECT category, pct_change_25_26, pct_change_24_26, direction_25_26, direction_24_26 FROM chg2""")

DIRECTION_COUNTS = _with("""
SELECT period, direction, count(*) AS n_categories FROM (
  SELECT '2025_2026' AS period, direction_25_26 AS direction FROM chg2
  UNION ALL SELECT '2024_2026', direction_24_26 FROM chg2) WHERE direction IS NOT NULL GROUP BY 1, 2""")

TOP_ANNUAL_CHANGE = _with("""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY pct_change_24_26 DESC NULLS LAST, category)::INTEGER AS rank,
         category, m2024, m2026, pct_change_24_26, direction_24_26 FROM chg2) WHERE rank <= 15""")

ANNUAL_CAGR = _with(f"""
SELECT category, {_rs('c', 2)} AS cagr, row_number() OVER (ORDER BY c DESC NULLS LAST, category) AS rank
FROM cagr_raw""")

SCREEN_TRENDS = _with(f"""
SELECT row_number() OVER (ORDER BY s DESC, category)::INTEGER AS rank, category, s AS slope_per_month,
       r AS r_squared
FROM (SELECT category, {_rs('slope', 4)} AS s, {_rs('r2', 3)} AS r FROM trend) WHERE s > 0.1 AND r > 0.5""")

ANNUAL_REPORT = _with("SELECT * FROM report")

SCREEN_GROWTH = _with("""
SELECT row_number() OVER (ORDER BY cagr DESC, category)::INTEGER AS rank, category, cagr, slope_per_month,
       r_squared
FROM report WHERE cagr > 5 AND r_squared > 0.7""")

_CUT = """,
cut AS (SELECT * FROM hist WHERE date <= DATE '2024-12-22'),
cmed AS (SELECT category, median(price) AS median_price, count(*) AS n_rows FROM cut GROUP BY category),
dist AS (
  SELECT c.category, product_id, name, merchant, date, price, m.median_price AS category_median,
         abs(price - m.median_price) AS dist
  FROM cut c JOIN cmed m USING (category))"""

CUTOFF_BASELINE = _with("SELECT * FROM cmed", HISTORY_CTE + _CUT)
DISTANCE_TO_MEDIAN = _with("SELECT * FROM dist", HISTORY_CTE + _CUT)
REPRESENTATIVE_PRODUCT = _with("""
SELECT category, name, price, product_id, merchant, date, dist FROM (
  SELECT *, row_number() OVER (PARTITION BY category
                               ORDER BY dist, date, product_id, merchant, price, name) AS rn FROM dist)
WHERE rn = 1""", HISTORY_CTE + _CUT)
