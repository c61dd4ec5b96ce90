"""Price comparisons over time and between chains, and an audit of the stored weekly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions import iso_week_label, month_ordinal, parse_day_first, pct_change, round_exact, strip_unicode, week_start
from pricelens.operators import history as H
from pricelens.operators import incremental as I
from pricelens.operators.series import with_scalars
from pricelens.plans.incremental import bootstrap_series
from pricelens.session import materialize, task_count
from pricelens.sources.tables import OBSERVATION_COLUMNS, read_dashboard_docs, read_observations


FOLLOW_DAYS = 7
# Medians closer than this count as equal.
SAME_MEDIAN = 0.000001


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Since when each product's price at each chain held, until when, and by how much it changed.

    A day's price is that of the latest landed row, the lowest if several landed together.
    Days without data don't end a period.
    """
    days = (read_observations(spark, data_dir)
            .select("product_id", "merchant", parse_day_first("date").alias("date"), "landed_at", "price")
            .where("date is not null and price is not null")
            # All steps below work item by item, so the rows are dealt out once.
            .repartition(task_count(spark), "product_id", "merchant")
            .groupBy("product_id", "merchant", "date")
            .agg(F.min_by("price", F.struct(-F.unix_micros("landed_at"), F.col("price"))).alias("price")))
    item = Window.partitionBy("product_id", "merchant")
    changed = F.coalesce(F.lag("price").over(item.orderBy("date")) != F.col("price"), F.lit(True))
    periods = (days.withColumn("changed", changed.cast("int"))
               .withColumn("period", F.sum("changed").over(item.orderBy("date")))
               .groupBy("product_id", "merchant", "period")
               .agg(F.min("date").alias("valid_from"), F.max("date").alias("last_seen"),
                    F.min("price").alias("price"), F.count(F.lit(1)).alias("n_days")))
    order = item.orderBy("valid_from")
    before = F.col("previous_price")
    return (periods.withColumn("previous_price", F.lag("price").over(order))
            .select("product_id", "merchant", "valid_from", "last_seen",
                    F.date_sub(F.lead("valid_from").over(order), 1).alias("valid_to"), "price", "n_days", "previous_price",
                    F.when(before != 0, (F.col("price") - before) / before * 100).alias("pct_change")))


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index per category over products priced at the same chain in both months.

    Each month is linked to the category's latest earlier month with data by the geometric mean
    of its items' price ratios, so products that come and go don't move the index.
    """
    items = (H.price_history(read_observations(spark, data_dir), also=("product_id", "merchant")).where("price > 0")
             .groupBy("category", "product_id", "merchant", F.trunc("date", "month").alias("month_start"))
             .agg(F.avg("price").alias("price")))
    order = Window.partitionBy("category", "product_id", "merchant").orderBy("month_start")
    linked = materialize(items.select("category", "month_start", F.lag("month_start").over(order).alias("seen"),
                                      F.ln(F.col("price") / F.lag("price").over(order)).alias("change"))
                         .groupBy("category", "month_start", "seen").agg(F.count("change").alias("n"), F.sum("change").alias("change")),
                         spark, "price-links")
    by_month = Window.partitionBy("category").orderBy("month_start")
    months = (linked.select("category", "month_start").distinct()
              .withColumn("seen", F.lag("month_start").over(by_month)))
    links = (months.join(linked, ["category", "month_start", "seen"], "left")
             .withColumn("change", F.col("change") / F.nullif("n", F.lit(0))))
    return links.select("category", "month_start", F.coalesce("n", F.lit(0)).cast("long").alias("n_matched"),
                        F.exp("change").alias("link"),
                        (F.exp(F.coalesce(F.sum("change").over(by_month), F.lit(0.0))) * 100).alias("price_index"))


def merchant_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """How cheap or dear each chain is per month, on products that at least two chains sell."""
    prices = (H.price_history(read_observations(spark, data_dir), also=("product_id", "merchant")).where("price > 0 and merchant != 'not found'")
              .groupBy(F.trunc("date", "month").alias("month_start"), "product_id", "merchant").agg(F.median("price").alias("price")))
    return (prices.groupBy("month_start", "product_id")
            .agg(F.median("price").alias("market"), F.min("price").alias("lowest"),
                 F.collect_list(F.struct("merchant", "price")).alias("offers"))
            .where(F.size("offers") > 1)
            .select("month_start", "market", "lowest", F.inline("offers"))
            .groupBy("month_start", "merchant")
            .agg(F.count(F.lit(1)).alias("n_products"), F.median(F.col("price") / F.col("market") * 100).alias("price_level"),
                 F.count_if(F.col("price") == F.col("lowest")).alias("n_cheapest")))


def audit_weekly_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells in which the stored weekly series differs from a rebuild from all snapshots.

    Weeks after the stored series' last one aren't due yet and are left out.
    """
    stored = materialize(I.import_dashboard_state(read_dashboard_docs(spark, data_dir))
                         .select("category", "week_start", F.col("median_price").alias("stored_median")), spark, "stored-series")
    rebuilt = bootstrap_series(read_observations(spark, data_dir)).select(
        "category", "week_start", round_exact("median_price", 2).alias("rebuilt_median"))
    due = stored.agg(F.max("week_start").alias("last"))
    old, new = F.col("stored_median"), F.col("rebuilt_median")
    return (with_scalars(stored.join(rebuilt, ["category", "week_start"], "full"), due)
            .where((F.col("week_start") <= F.col("last")) & ~old.eqNullSafe(new))
            .select("category", "week_start", iso_week_label("week_start").alias("year_week"), "stored_median", "rebuilt_median",
                    F.when(old.isNull(), "missing").when(new.isNull(), "extra").otherwise("changed").alias("status"),
                    (new - old).alias("difference")))


def inflation_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each category adds to the yearly price change of products sold then and now.

    A product at a chain is compared with itself twelve months earlier. Every such pair weighs the
    same, so a month's effects multiply to the overall change.
    """
    items = (H.price_history(read_observations(spark, data_dir), also=("product_id", "merchant")).where("price > 0 and price < double('infinity')")
             .groupBy("category", "product_id", "merchant", F.trunc("date", "month").alias("month_start"))
             .agg(F.avg("price").alias("price")))
    year_before = (Window.partitionBy("category", "product_id", "merchant").orderBy(month_ordinal("month_start")).rangeBetween(-12, -12))
    change = F.ln(F.col("price") / F.first("price").over(year_before))
    months = (items.select("month_start", "category", change.alias("change")).where("change is not null")
              .groupBy("month_start", "category").agg(F.count(F.lit(1)).alias("n_matched"), F.sum("change").alias("change")))
    month = Window.partitionBy("month_start")
    index = lambda total, n: F.exp(total / n) * 100
    n_items = F.sum("n_matched").over(month)
    return months.select("month_start", "category", "n_matched", index(F.col("change"), F.col("n_matched")).alias("category_index"),
                         index(F.sum("change").over(month), n_items).alias("overall_index"),
                         index(F.col("change"), n_items).alias("effect_index"))


def price_leadership(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one chain changes a product's price within a week after another did, the same way.

    Each change of a follower answers the leaders' changes of the days before it, back to the
    follower's own last change that way. Each change looks at its product's last days only, so no
    two chains' histories are compared as a whole.
    """
    periods = materialize(
        price_periods(spark, data_dir).where("merchant != 'not found'")
        .select("product_id", "merchant", F.col("valid_from").alias("day"), (F.col("price") > F.col("previous_price")).alias("up")),
        spark, "price-changes")
    changes = periods.where("up is not null")
    sellers = periods.select("product_id", F.col("merchant").alias("follower")).distinct()
    pair = ["leader", "follower"]
    led = changes.withColumnRenamed("merchant", "leader")
    counted = (led.groupBy("product_id", "leader").count().join(sellers, "product_id").where("leader != follower")
               .groupBy(*pair).agg(F.sum("count").alias("n_changes")))
    last_own = F.lag("day").over(Window.partitionBy("product_id", "merchant", "up").orderBy("day"))
    days_before = Window.partitionBy("product_id", "up").orderBy(F.unix_date("day")).rangeBetween(-FOLLOW_DAYS, -1)
    answers = (changes.repartition(task_count(spark), "product_id")
               .select(F.col("merchant").alias("follower"), F.col("day").alias("followed_on"), last_own.alias("last_own"),
                       F.collect_list(F.struct(F.col("merchant").alias("leader"), "day")).over(days_before).alias("before")))
    followed = (answers.select("follower", "followed_on", "last_own", F.inline("before"))
                .where("leader != follower and (last_own is null or day >= last_own)")
                .groupBy(*pair).agg(F.count(F.lit(1)).alias("n_followed"), F.median(F.datediff("followed_on", "day")).alias("median_lag_days")))
    n_followed = F.coalesce("n_followed", F.lit(0)).cast("long")
    return (counted.join(followed, pair, "left")
            .select(*pair, "n_changes", n_followed.alias("n_followed"), (n_followed / F.col("n_changes") * 100).alias("follow_rate"), "median_lag_days"))


def promotion_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each promotion costs at each chain, in percent of the product's last price there without one.

    A day's price is that of the latest landed row, the lowest if several landed together; the
    promotions of all rows at that price count.
    """
    offer = ["product_id", "merchant", "date"]
    text = F.nullif(strip_unicode("promo"), F.lit(""))
    offers = (read_observations(spark, data_dir)
              .select("product_id", "merchant", parse_day_first("date").alias("date"), "landed_at", text.alias("promo"), "price")
              .where("date is not null and price > 0 and price < double('infinity') and merchant != 'not found'")
              .groupBy(*offer, "price").agg(F.max("landed_at").alias("landed_at"), F.collect_set("promo").alias("promos"))
              .groupBy(*offer).agg(F.max_by(F.struct("price", "promos"), F.struct("landed_at", -F.col("price"))).alias("offer"))
              .select(*offer, "offer.*"))
    earlier = Window.partitionBy("product_id", "merchant").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    usual = F.last(F.when(F.size("promos") == 0, F.col("price")), ignorenulls=True).over(earlier)
    return (offers.withColumn("usual", usual).select("merchant", F.explode("promos").alias("promo"), "price", "usual")
            .groupBy("merchant", "promo")
            .agg(F.count(F.lit(1)).alias("n_offers"), F.count("usual").alias("n_compared"),
                 F.median(F.col("price") / F.col("usual") * 100).alias("price_level"),
                 F.count_if(F.col("price") >= F.col("usual")).alias("n_not_cheaper")))


def weekly_median_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that a weekly median has had since it first appeared, and when rows changed it.

    Rows count from their first landing. They are reduced to price counts per cell and landing
    first, so the running medians sort distinct prices, not rows.
    """
    cell = ["category", "week_start"]
    landed = H.history_columns(read_observations(spark, data_dir).groupBy(*OBSERVATION_COLUMNS).agg(F.min("landed_at").alias("landed_at")))
    counts = landed.groupBy("category", week_start("date").alias("week_start"), "landed_at", "price").agg(F.count(F.lit(1)).alias("n"))
    so_far = Window.partitionBy(*cell).orderBy("landed_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    values = (counts.select(*cell, "landed_at", F.percentile("price", F.lit(0.5), F.col("n")).over(so_far).alias("median_price"),
                            F.sum("n").over(so_far).alias("n_rows"))
              .groupBy(*cell, "landed_at").agg(F.first("median_price").alias("median_price"), F.first("n_rows").alias("n_rows")))
    order = Window.partitionBy(*cell).orderBy("landed_at")
    before = F.col("previous_median")
    revised = (values.withColumn("previous_median", F.lag("median_price").over(order))
               .where(before.isNull() | (F.abs(F.col("median_price") - before) > SAME_MEDIAN)))
    return revised.select(*cell, "landed_at", (F.row_number().over(order) - 1).alias("revision"), "median_price", "n_rows",
                          "previous_median", pct_change("median_price", before).alias("pct_change"))
