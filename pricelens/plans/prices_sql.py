"""Reference SQL (DuckDB dialect) for the price comparisons, each named for what it computes."""

from pricelens.plans.weekly_sql import HISTORY_CTE, leaf_sql, parse_sql, strip_sql

_PERIODS_CTE = f"""
days AS (
  SELECT product_id, merchant, {parse_sql('date')} AS date, first(price ORDER BY landed_at DESC, price) AS price
  FROM observations WHERE {parse_sql('date')} IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, merchant ORDER BY date)
          - row_number() OVER (PARTITION BY product_id, merchant, price ORDER BY date) AS run FROM days),
periods AS (
  SELECT product_id, merchant, min(date) AS valid_from, max(date) AS last_seen, price, count(*) AS n_days
  FROM marked GROUP BY product_id, merchant, price, run)"""

PRICE_PERIODS = f"""
WITH {_PERIODS_CTE}
SELECT product_id, merchant, valid_from, last_seen,
       (lead(valid_from) OVER w - INTERVAL 1 DAY)::DATE AS valid_to, price, n_days, lag(price) OVER w AS previous_price,
       CASE WHEN lag(price) OVER w != 0 THEN (price - lag(price) OVER w) / lag(price) OVER w * 100 END AS pct_change
FROM periods WINDOW w AS (PARTITION BY product_id, merchant ORDER BY valid_from)"""

MATCHED_PRICE_INDEX = f"""
WITH {HISTORY_CTE},
items AS (
  SELECT category, product_id, merchant, date_trunc('month', date)::DATE AS m, avg(price) AS price
  FROM hist WHERE price > 0 GROUP BY ALL),
months AS (SELECT category, m, lag(m) OVER (PARTITION BY category ORDER BY m) AS before FROM (SELECT DISTINCT category, m FROM items)),
links AS (
  SELECT c.category, c.m, count(b.price) AS n, avg(ln(a.price / b.price)) AS change
  FROM months c JOIN items a ON a.category = c.category AND a.m = c.m
  LEFT JOIN items b ON b.category = a.category AND b.product_id = a.product_id AND b.merchant = a.merchant AND b.m = c.before
  GROUP BY ALL)
SELECT category, m AS month_start, n AS n_matched, exp(change) AS link,
       100 * exp(coalesce(sum(change) OVER (PARTITION BY category ORDER BY m), 0)) AS price_index
FROM links"""

MERCHANT_PRICE_LEVEL = f"""
WITH {HISTORY_CTE},
prices AS (
  SELECT date_trunc('month', date)::DATE AS month_start, product_id, merchant, median(price) AS price
  FROM hist WHERE price > 0 AND merchant != 'not found' GROUP BY ALL),
market AS (
  SELECT month_start, product_id, median(price) AS market, min(price) AS lowest FROM prices GROUP BY ALL HAVING count(*) > 1)
SELECT month_start, merchant, count(*) AS n_products, median(price / market * 100) AS price_level,
       count(*) FILTER (WHERE price = lowest) AS n_cheapest
FROM prices JOIN market USING (month_start, product_id) GROUP BY ALL"""

INFLATION_CONTRIBUTIONS = f"""
WITH {HISTORY_CTE},
items AS (
  SELECT category, product_id, merchant, date_trunc('month', date)::DATE AS m, avg(price) AS price
  FROM hist WHERE price > 0 AND isfinite(price) GROUP BY ALL),
ratios AS (
  SELECT a.m, a.category, ln(a.price / b.price) AS r
  FROM items a JOIN items b ON a.category = b.category AND a.product_id IS NOT DISTINCT FROM b.product_id
    AND a.merchant IS NOT DISTINCT FROM b.merchant AND b.m = (a.m - INTERVAL 1 YEAR)::DATE),
overall AS (SELECT m, count(*) AS n, sum(r) AS r FROM ratios GROUP BY m)
SELECT m AS month_start, category, count(*) AS n_matched, 100 * exp(avg(ratios.r)) AS category_index,
       100 * exp(any_value(overall.r / n)) AS overall_index, 100 * exp(sum(ratios.r) / any_value(n)) AS effect_index
FROM ratios JOIN overall USING (m) GROUP BY m, category"""

PRICE_LEADERSHIP = f"""
WITH {_PERIODS_CTE},
changes AS (
  SELECT * FROM (
    SELECT product_id, merchant, valid_from AS day,
           sign(price - lag(price) OVER (PARTITION BY product_id, merchant ORDER BY valid_from)) AS way
    FROM periods WHERE merchant != 'not found') WHERE way IS NOT NULL),
sellers AS (SELECT DISTINCT product_id, merchant FROM periods WHERE merchant != 'not found'),
answers AS (
  SELECT a.merchant AS leader, s.merchant AS follower,
         (SELECT min(b.day) - a.day FROM changes b WHERE b.product_id = a.product_id AND b.merchant = s.merchant
            AND b.way = a.way AND b.day BETWEEN a.day + 1 AND a.day + 7) AS lag
  FROM changes a JOIN sellers s ON a.product_id = s.product_id AND a.merchant != s.merchant)
SELECT leader, follower, count(*) AS n_changes, count(lag) AS n_followed, count(lag) / count(*) * 100 AS follow_rate,
       median(lag) AS median_lag_days
FROM answers GROUP BY leader, follower"""

PROMOTION_SAVINGS = f"""
WITH rows AS (
  SELECT product_id, merchant, {parse_sql('date')} AS date, landed_at, price, NULLIF({strip_sql('promo')}, '') AS promo
  FROM observations
  WHERE {parse_sql('date')} IS NOT NULL AND price > 0 AND isfinite(price) AND merchant != 'not found'),
prices AS (
  SELECT product_id, merchant, date, first(price ORDER BY landed_at DESC, price) AS price FROM rows GROUP BY ALL),
offers AS (
  SELECT product_id, merchant, date, price, list(DISTINCT promo) FILTER (WHERE promo IS NOT NULL) AS promos
  FROM rows JOIN prices USING (product_id, merchant, date, price) GROUP BY ALL),
compared AS (
  SELECT o.merchant, o.promos, o.price, u.price AS usual
  FROM offers o ASOF LEFT JOIN (SELECT * FROM offers WHERE promos IS NULL) u
    ON o.product_id = u.product_id AND o.merchant = u.merchant AND o.date > u.date)
SELECT merchant, promo, count(*) AS n_offers, count(usual) AS n_compared, median(price / usual * 100) AS price_level,
       count(*) FILTER (WHERE price >= usual) AS n_not_cheaper
FROM (SELECT merchant, unnest(promos) AS promo, price, usual FROM compared) GROUP BY merchant, promo"""

WEEKLY_MEDIAN_REVISIONS = f"""
WITH landed AS (
  SELECT product_id, name, date, unit, category_name, category_codes, monimi_meiosi, promo, supplier_name, supplier_code,
         merchant, price, min(landed_at) AS landed_at
  FROM observations GROUP BY ALL),
hist AS (
  SELECT {leaf_sql('category_name')} AS category, date_trunc('week', {parse_sql('date')})::DATE AS week_start, price, landed_at
  FROM landed WHERE {parse_sql('date')} IS NOT NULL AND price IS NOT NULL AND {leaf_sql('category_name')} IS NOT NULL),
medians AS (
  SELECT category, week_start, t.landed_at, median(price) AS median_price, count(*) AS n_rows
  FROM (SELECT DISTINCT landed_at FROM observations) t JOIN hist h ON h.landed_at <= t.landed_at GROUP BY ALL),
changed AS (
  SELECT *, lag(median_price) OVER (PARTITION BY category, week_start ORDER BY landed_at) AS previous_median FROM medians)
SELECT category, week_start, landed_at,
       (row_number() OVER (PARTITION BY category, week_start ORDER BY landed_at) - 1)::INTEGER AS revision, median_price, n_rows,
       previous_median, (median_price - previous_median) / nullif(previous_median, 0) * 100 AS pct_change
FROM changed WHERE previous_median IS NULL OR abs(median_price - previous_median) > 0.000001"""
