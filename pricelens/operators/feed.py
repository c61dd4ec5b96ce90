"""Flattening of price-feed and fresh-basket documents.

Each feed document carries its own merchant, supplier and category
dictionaries, so every lookup is scoped to the document. The dictionaries
are reduced to one row per (document, id) (first or last entry winning as
required) and folded into one row of lookup maps per document; product
entries join that row once on the document id and resolve every id inside
the row, before the prices multiply the rows. The maps grow with the number
of documents, so the join strategy is left to adaptive execution, which
broadcasts them only when their measured size is below the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import parse_day_first, strip_unicode

NOT_FOUND_NAME = "not found"     # default merchant and supplier name
NOT_FOUND_CATEGORY = "Not found"  # default category name (capital N)
DOCUMENT_KEYS = ("retailer", "from", "to")  # basket item keys that come from the document


def category_nodes(feeds: DataFrame) -> DataFrame:
    """Every node of each document's three-level tree, in pre-order.

    Roots, sub-categories and leaves are exploded with their positions; the
    order key (root, sub, leaf) with -1 for an absent level sorts a parent
    directly before its children. The ordinal is numbered within one
    document, whose tree is bounded by the document itself.
    """
    roots = feeds.select("feed_id", F.posexplode("categories").alias("i", "root"))
    subs = roots.select("feed_id", "i", F.posexplode("root.sub_categories").alias("j", "sub"))
    leaves = subs.select("feed_id", "i", "j", F.posexplode("sub.sub_sub_categories").alias("k", "leaf"))
    nodes = (roots.select("feed_id", "i", F.lit(-1).alias("j"), F.lit(-1).alias("k"), F.lit(1).alias("level"),
                          F.col("root.uuid").alias("uuid"), F.col("root.name").alias("name"))
             .unionByName(subs.select("feed_id", "i", "j", F.lit(-1).alias("k"), F.lit(2).alias("level"),
                                      F.col("sub.uuid").alias("uuid"), F.col("sub.name").alias("name")))
             .unionByName(leaves.select("feed_id", "i", "j", "k", F.lit(3).alias("level"),
                                        F.col("leaf.uuid").alias("uuid"), F.col("leaf.name").alias("name"))))
    w = Window.partitionBy("feed_id").orderBy("i", "j", "k")
    return nodes.select("feed_id", (F.row_number().over(w) - 1).cast("int").alias("ordinal"),
                        F.col("level").cast("int").alias("level"), "uuid", "name")


def category_paths(feeds: DataFrame) -> DataFrame:
    """One row per complete root -> sub-category -> leaf path; shorter branches give none."""
    return (feeds.select("feed_id", F.explode("categories").alias("r"))
            .select("feed_id", "r", F.explode("r.sub_categories").alias("s"))
            .select("feed_id", "r", "s", F.explode("s.sub_sub_categories").alias("l"))
            .select("feed_id", F.col("r.name").alias("name"), F.col("r.uuid").alias("uuid"),
                    F.col("s.name").alias("sub_name"), F.col("s.uuid").alias("sub_uuid"),
                    F.col("l.name").alias("sub_sub_name"), F.col("l.uuid").alias("sub_sub_uuid")))


def _first_per_id(feeds: DataFrame, array_col: str, id_col: str) -> DataFrame:
    """Per document and id, the name of the first entry listing that id."""
    return (feeds.select("feed_id", F.posexplode(array_col).alias("pos", "e"))
            .groupBy("feed_id", F.col(f"e.{id_col}").alias(id_col))
            .agg(F.min_by("e.name", "pos").alias("name")))


def merchant_dictionary(feeds: DataFrame) -> DataFrame:
    """(feed_id, merchant_uuid) -> name; the first listed entry wins a repeated id."""
    return _first_per_id(feeds, "merchants", "merchant_uuid")


def supplier_dictionary(feeds: DataFrame) -> DataFrame:
    """(feed_id, id) -> name; the first listed entry wins a repeated id."""
    return _first_per_id(feeds, "suppliers", "id")


def category_dictionary(feeds: DataFrame) -> DataFrame:
    """(feed_id, uuid) -> name of the last node carrying that uuid, in tree order."""
    return (category_nodes(feeds).groupBy("feed_id", "uuid")
            .agg(F.max_by("name", "ordinal").alias("name")))


def parse_category_codes(raw: str = "category"):
    """The raw category JSON as a list of ids; null when null or not a list."""
    return F.from_json(F.col(raw), "array<bigint>")


def _as_map(dictionary: DataFrame, id_col: str, name: str) -> DataFrame:
    """Per document, its (id -> name) dictionary as one map (null ids can never match)."""
    return (dictionary.filter(F.col(id_col).isNotNull())
            .groupBy("feed_id")
            .agg(F.map_from_entries(F.collect_list(F.struct(id_col, "name"))).alias(name)))


def lookup_maps(feeds: DataFrame) -> DataFrame:
    """One row per document with its merchant, supplier and category lookups as maps.

    A document's dictionaries ship inside it, so each map is bounded by the
    document; products join these rows on their document id once, and the
    join is broadcast by adaptive execution whenever the maps are small.
    """
    merchants = _as_map(merchant_dictionary(feeds), "merchant_uuid", "merchant_map")
    suppliers = _as_map(supplier_dictionary(feeds), "id", "supplier_map")
    categories = _as_map(category_dictionary(feeds), "uuid", "category_map")
    return (feeds.select("feed_id")
            .join(merchants, "feed_id", "left")
            .join(suppliers, "feed_id", "left")
            .join(categories, "feed_id", "left"))


def _category_name(codes: str = "category_codes", names: str = "category_map") -> F.Column:
    """Ids in list order replaced by their names ('Not found' if unknown), joined with ', '."""
    path = F.array_join(F.transform(codes, lambda c: F.coalesce(
        F.try_element_at(F.col(names), c), F.lit(NOT_FOUND_CATEGORY))), ", ")
    return F.when(F.size(codes) > 0, path)


def category_lookup(products: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per product entry: its category ids, their names joined with ', ', and the leaf."""
    maps = lookup_maps(feeds).select("feed_id", "category_map")
    return (products.select("feed_id", "position", parse_category_codes().alias("category_codes"))
            .join(maps, "feed_id", "left")
            .select("feed_id", "position", "category_codes", _category_name().alias("category_name"))
            .withColumn("leaf", strip_unicode(F.substring_index("category_name", ",", -1))))


def explode_prices(products: DataFrame, extra: list[str] | None = None,
                   price_fields: list[str] | None = None) -> DataFrame:
    """One row per product entry x price entry (price_index from 0); empty lists give none.

    `extra` names further product columns to carry onto every price row, and
    `price_fields` further fields of the price entries.
    """
    fields = F.from_json("extra_fields", "struct<date: string, unit: string>")
    return products.select(
        "feed_id", "position", F.posexplode("prices").alias("price_index", "p"),
        F.col("barcode").alias("product_id"), "name",
        parse_day_first(fields["date"]).alias("date"), fields["unit"].alias("unit"),
        "monimi_meiosi", "promo", F.col("supplier").alias("supplier_code"), *(extra or []),
    ).select("*", F.col("p.merchant_uuid").alias("merchant_uuid"),
             F.col("p.price").try_cast("double").alias("price"),
             *[F.col(f"p.{f}").alias(f) for f in (price_fields or [])]).drop("p")


def normalize_feed(feeds: DataFrame, products: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Observation rows from feed documents: one per product and merchant price.

    Category names are resolved per product entry before the prices multiply
    the rows; merchant and supplier names come from the same document's
    dictionaries, the first listed entry winning. `extra` names further
    product columns to keep.
    """
    def with_merchant(p):
        name = F.try_element_at(F.col("merchant_map"), p["merchant_uuid"].try_cast("bigint"))
        return F.struct(p["merchant_uuid"].alias("merchant_uuid"), p["price"].alias("price"),
                        name.alias("merchant"))

    named = (products.withColumn("category_codes", parse_category_codes())
             .join(lookup_maps(feeds), "feed_id", "left")
             .withColumn("category_name", _category_name())
             .withColumn("supplier_name", F.try_element_at("supplier_map", F.col("supplier")))
             .withColumn("prices", F.transform("prices", with_merchant))
             .drop("category_map", "supplier_map", "merchant_map"))
    rows = explode_prices(named, extra=["category_codes", "category_name", "supplier_name", *(extra or [])],
                          price_fields=["merchant"])
    return rows.select(
        "feed_id", F.col("position").cast("int").alias("position"),
        F.col("price_index").cast("int").alias("price_index"), "product_id", "name", "date", "unit",
        "category_name", "category_codes", "monimi_meiosi", "promo",
        F.coalesce("supplier_name", F.lit(NOT_FOUND_NAME)).alias("supplier_name"), "supplier_code",
        F.coalesce("merchant", F.lit(NOT_FOUND_NAME)).alias("merchant"), "merchant_uuid", "price", *(extra or []))


def _item_fields(item: str = "item"):
    """An item's entries except the document-level keys, sorted by key."""
    keep = F.map_filter(F.col(item), lambda k, v: ~k.isin(*DOCUMENT_KEYS))
    return F.array_sort(F.map_entries(keep)).cast("array<struct<key:string,value:string>>")


def explode_basket(baskets: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per retailer x item: basket_id, retailer, from, to (parsed), item_no, fields.

    Item keys are free, so they stay a sorted key/value list; naming `fields`
    adds one text column per named key as well (null where an item lacks it).
    The document's retailer and period always win over item keys of those names.
    """
    items = (baskets
             .select("basket_id", parse_day_first("from").alias("from"), parse_day_first("to").alias("to"),
                     F.explode("retailers").alias("retailer", "r"))
             .select("basket_id", "retailer", "from", "to",
                     F.posexplode("r.basket").alias("item_no", "item")))
    named = [F.try_element_at("item", F.lit(f)).alias(f) for f in (fields or []) if f not in DOCUMENT_KEYS]
    return items.select("basket_id", "retailer", "from", "to", F.col("item_no").cast("int").alias("item_no"),
                        _item_fields().alias("fields"), *named)


def current_baskets(baskets: DataFrame) -> DataFrame:
    """Per validity period, only the latest fetch (ties to the larger id) counts."""
    period = baskets.select("basket_id", "fetched_at",
                            parse_day_first("from").alias("_f"), parse_day_first("to").alias("_t"))
    latest = (period.groupBy("_f", "_t")
              .agg(F.max_by("basket_id", F.struct("fetched_at", "basket_id")).alias("basket_id")))
    return baskets.join(latest.select("basket_id"), "basket_id", "left_semi")


def ingest_baskets(baskets: DataFrame) -> DataFrame:
    """Basket items of the current fetch of every validity period."""
    return explode_basket(current_baskets(baskets))


def consolidate_baskets(baskets: DataFrame) -> DataFrame:
    """Every fetch's items kept once per (retailer, from, to, fields); unreadable periods left out."""
    return (explode_basket(baskets)
            .filter(F.col("from").isNotNull() & F.col("to").isNotNull())
            .select("retailer", "from", "to", "fields").distinct())


def merge_baskets(archived: DataFrame, documents: DataFrame) -> DataFrame:
    """One basket history from archived items (a map `item` each) and fetched documents.

    Documents name the retailer and period of their items, archived items carry them as
    columns. Empty and null fields don't count, so an item is the same in either form. Items
    whose period can't be read are left out; equal ones are kept once.
    """
    place = [F.try_element_at("item", F.lit(k)).alias(k) for k in DOCUMENT_KEYS]
    filed = archived.select(*place, _item_fields().alias("fields"))
    fetched = (documents.select("from", "to", F.explode("retailers").alias("retailer", "r"))
               .select("retailer", "from", "to", F.explode("r.basket").alias("item"))
               .select("retailer", "from", "to", _item_fields().alias("fields")))
    return (filed.unionByName(fetched)
            .select("retailer", parse_day_first("from").alias("from"), parse_day_first("to").alias("to"),
                    F.filter("fields", lambda e: e["value"] != "").alias("fields"))
            .filter(F.col("from").isNotNull() & F.col("to").isNotNull())
            .distinct())
