"""Reference SQL (DuckDB dialect) for the ingest and consolidation jobs."""

from pricelens.plans.weekly_sql import HISTORY_CTE, parse_sql

_WS = r"[\t\n\x0B\f\r\x{85}\pZ]"

TREE_CTE = """
r AS (SELECT feed_id, i, categories[i + 1] AS root
      FROM (SELECT feed_id, categories, unnest(range(len(categories))) AS i FROM feeds)),
s AS (SELECT feed_id, i, j, root, root.sub_categories[j + 1] AS sub
      FROM (SELECT feed_id, i, root, unnest(range(len(root.sub_categories))) AS j FROM r)),
l AS (SELECT feed_id, i, j, k, root, sub, sub.sub_sub_categories[k + 1] AS leaf
      FROM (SELECT feed_id, i, j, root, sub, unnest(range(len(sub.sub_sub_categories))) AS k FROM s)),
all_nodes AS (
  SELECT feed_id, i, -1 AS j, -1 AS k, 1 AS level, root.uuid AS uuid, root.name AS name FROM r
  UNION ALL SELECT feed_id, i, j, -1, 2, sub.uuid, sub.name FROM s
  UNION ALL SELECT feed_id, i, j, k, 3, leaf.uuid, leaf.name FROM l),
nodes AS (
  SELECT feed_id, (row_number() OVER (PARTITION BY feed_id ORDER BY i, j, k) - 1)::INTEGER AS ordinal,
         level::INTEGER AS level, uuid, name FROM all_nodes),
cdict AS (SELECT feed_id, uuid, arg_max(name, ordinal) AS name FROM nodes GROUP BY 1, 2),
mx AS (SELECT feed_id, i AS pos, merchants[i + 1] AS m
       FROM (SELECT feed_id, merchants, unnest(range(len(merchants))) AS i FROM feeds)),
mdict AS (SELECT feed_id, m.merchant_uuid AS merchant_uuid, arg_min(m.name, pos) AS name FROM mx GROUP BY 1, 2),
sx AS (SELECT feed_id, i AS pos, suppliers[i + 1] AS e
       FROM (SELECT feed_id, suppliers, unnest(range(len(suppliers))) AS i FROM feeds)),
sdict AS (SELECT feed_id, e.id AS id, arg_min(e.name, pos) AS name FROM sx GROUP BY 1, 2),
prod AS (
  SELECT feed_id, position,
         CASE WHEN json_valid(category) AND json_type(category::JSON) = 'ARRAY'
              THEN try_cast(category::JSON AS BIGINT[]) END AS codes
  FROM feed_products),
px AS (SELECT feed_id, position, idx, codes[idx + 1] AS uuid
       FROM (SELECT feed_id, position, codes, unnest(range(len(codes))) AS idx FROM prod)),
pn AS (
  SELECT px.feed_id, px.position, string_agg(coalesce(c.name, 'Not found'), ', ' ORDER BY idx) AS category_name
  FROM px LEFT JOIN cdict c ON c.feed_id = px.feed_id AND c.uuid = px.uuid GROUP BY 1, 2),
lookup AS (
  SELECT p.feed_id, p.position, p.codes AS category_codes,
         CASE WHEN len(p.codes) > 0 THEN pn.category_name END AS category_name
  FROM prod p LEFT JOIN pn USING (feed_id, position))
"""


def _with(body: str, cte: str = TREE_CTE) -> str:
    return f"WITH {cte}\n{body}"


CATEGORY_NODES = _with("SELECT * FROM nodes")

CATEGORY_PATHS = _with("""
SELECT feed_id, root.name AS name, root.uuid AS uuid, sub.name AS sub_name, sub.uuid AS sub_uuid,
       leaf.name AS sub_sub_name, leaf.uuid AS sub_sub_uuid FROM l""")

MERCHANT_DICTIONARY = _with("SELECT * FROM mdict")
SUPPLIER_DICTIONARY = _with("SELECT * FROM sdict")

CATEGORY_LOOKUP = _with(f"""
SELECT feed_id, position, category_codes, category_name,
       regexp_replace(regexp_extract(category_name, '[^,]*$'), '^{_WS}+|{_WS}+$', '', 'g') AS leaf
FROM lookup""")

NORMALIZE_FEED = _with(f"""
SELECT pp.feed_id, pp.position, pp.price_index::INTEGER AS price_index, pp.barcode AS product_id, pp.name,
       {parse_sql("json_extract_string(pp.extra_fields, '$.date')")} AS date,
       json_extract_string(pp.extra_fields, '$.unit') AS unit,
       lk.category_name, lk.category_codes, pp.monimi_meiosi, pp.promo,
       coalesce(sd.name, 'not found') AS supplier_name, pp.supplier AS supplier_code,
       coalesce(md.name, 'not found') AS merchant, pp.p.merchant_uuid AS merchant_uuid,
       try_cast(pp.p.price AS DOUBLE) AS price
FROM (SELECT *, prices[i + 1] AS p, i AS price_index
      FROM (SELECT *, unnest(range(len(prices))) AS i FROM feed_products)) pp
LEFT JOIN lookup lk ON lk.feed_id = pp.feed_id AND lk.position = pp.position
LEFT JOIN sdict sd ON sd.feed_id = pp.feed_id AND sd.id = pp.supplier
LEFT JOIN mdict md ON md.feed_id = pp.feed_id AND md.merchant_uuid = try_cast(pp.p.merchant_uuid AS BIGINT)""")

BASKET_CTE = f"""
b AS (SELECT basket_id, fetched_at, {parse_sql('"from"')} AS f, {parse_sql('"to"')} AS t, retailers FROM baskets),
rx AS (SELECT basket_id, f, t, unnest(map_keys(retailers)) AS retailer, unnest(map_values(retailers)) AS r FROM b),
items AS (
  SELECT basket_id, retailer, f, t, k AS item_no,
         list_sort(list_filter(map_entries(r.basket[k + 1]), lambda e: e.key NOT IN ('retailer', 'from', 'to')))
           AS fields
  FROM (SELECT *, unnest(range(len(r.basket))) AS k FROM rx))
"""

INGEST_BASKETS = _with("""
SELECT i.basket_id, i.retailer, i.f AS "from", i.t AS "to", i.item_no::INTEGER AS item_no, i.fields
FROM items i
WHERE i.basket_id IN (SELECT basket_id FROM b
                      QUALIFY row_number() OVER (PARTITION BY f, t ORDER BY fetched_at DESC, basket_id DESC) = 1)""",
                       BASKET_CTE)

CONSOLIDATE_BASKETS = _with("""
SELECT DISTINCT retailer, f AS "from", t AS "to", fields FROM items WHERE f IS NOT NULL AND t IS NOT NULL""",
                            BASKET_CTE)

CONSOLIDATE_HISTORY = _with(f"""
SELECT product_id, name, {parse_sql('date')} AS date, unit, category_name, category_codes, monimi_meiosi,
       promo, supplier_name, supplier_code, merchant, price
FROM distinct_rows WHERE {parse_sql('date')} IS NOT NULL""", HISTORY_CTE)

_SNAP = r"'^data_([0-9]{1,2})_([0-9]{1,2})_([0-9]{4})\.csv$'"
SNAPSHOT_DATE_SQL = (f"CASE WHEN regexp_matches(source_file, {_SNAP}) THEN try_strptime("
                     f"regexp_extract(source_file, {_SNAP}, 1) || '-' || regexp_extract(source_file, {_SNAP}, 2)"
                     f" || '-' || regexp_extract(source_file, {_SNAP}, 3), '%d-%m-%Y')::DATE END")

LATEST_SNAPSHOT = f"""
WITH d AS (SELECT *, {SNAPSHOT_DATE_SQL} AS snapshot_date FROM observations)
SELECT * FROM d WHERE snapshot_date = (SELECT max(snapshot_date) FROM d)"""
