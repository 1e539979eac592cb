"""Product-grain marts: sales summary, dimension with tiers and review score, top sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_engine.functions.money import pct, round_div, unscaled



def _zero():
    return F.lit(0).cast("decimal(28,2)")


def _price_tier(price):
    return (
        F.when(price >= 100, "premium").when(price >= 50, "mid_range").when(price >= 20, "value").otherwise("budget")
    )


def _performance_tier(revenue):
    return (
        F.when(revenue >= 1000, "hero")
        .when(revenue >= 500, "strong")
        .when(revenue >= 100, "average")
        .when(revenue > 0, "weak")
        .otherwise("no_sales")
    )


def line_sales(items: DataFrame) -> DataFrame:
    """Per product id, over every order line (voided or unknown orders included).

    The distinct order count is planned as a two-level aggregation on
    (product_id, order_id), so a best-selling product is combined map-side first.
    """
    agg = items.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("times_ordered"),
        F.sum("quantity").alias("total_units_sold"),
        F.sum("line_total").alias("total_revenue"),
        F.sum("unit_price").alias("_price_sum"),
        F.count("unit_price").alias("_priced_lines"),
        F.sum("item_discount").alias("total_discounts_given"),
        F.count(F.lit(1)).alias("_lines"),
        F.count(F.when(F.col("item_discount") > 0, 1)).alias("_discounted_lines"),
    )
    return agg


def product_sales_summary(products: DataFrame, items: DataFrame) -> DataFrame:
    """Per product: distinct orders, units, revenue, gross profit, performance and price tier."""
    sales = line_sales(items)
    joined = products.join(sales, "product_id", "left")
    revenue = F.coalesce("total_revenue", _zero()).cast("decimal(28,2)")
    units = F.coalesce("total_units_sold", F.lit(0)).cast("bigint")
    return joined.select(
        "product_id",
        F.coalesce("times_ordered", F.lit(0)).cast("bigint").alias("times_ordered"),
        units.alias("total_units_sold"),
        revenue.alias("total_revenue"),
        F.round(revenue - F.col("cost_price") * units, 2).cast("decimal(28,2)").alias("total_gross_profit"),
        _performance_tier(revenue).alias("performance_tier"),
        _price_tier(F.col("retail_price")).alias("price_tier"),
    )


def top_products(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest line revenue (ties by product id).

    ``orderBy().limit()`` plans a per-partition top-k, so only k rows per task move.
    """
    top = summary.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "product_id", "total_revenue", "total_units_sold"
    )


def review_scores(reviews: DataFrame) -> DataFrame:
    """Per product id: review counts by star and the rating sum for averages."""
    rating = F.col("rating")
    agg = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count(F.when(rating == 5, 1)).alias("five_star_count"),
        F.count(F.when(rating == 1, 1)).alias("one_star_count"),
        F.sum(rating).alias("_rating_sum"),
        F.count(rating).alias("_rated"),
    )
    return agg


def dim_products(products: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Product dimension: catalogue columns, sales, profit, tiers, review score and quality alert."""
    joined = (
        products.drop("_loaded_at")
        .join(line_sales(items), "product_id", "left")
        .join(review_scores(reviews), "product_id", "left")
    )
    revenue = F.coalesce("total_revenue", _zero()).cast("decimal(28,2)")
    units = F.coalesce("total_units_sold", F.lit(0)).cast("bigint")
    reviews_n = F.coalesce("review_count", F.lit(0)).cast("bigint")
    five = F.coalesce("five_star_count", F.lit(0)).cast("bigint")
    one = F.coalesce("one_star_count", F.lit(0)).cast("bigint")
    avg_rating = round_div("_rating_sum", "_rated", 2, "decimal(5,2)")
    return joined.select(
        "product_id", "product_name", "category", "subcategory", "sku", "cost_price", "retail_price",
        "gross_margin_pct", "is_active", "created_at",
        F.coalesce("times_ordered", F.lit(0)).cast("bigint").alias("times_ordered"),
        units.alias("total_units_sold"),
        revenue.alias("total_revenue"),
        F.coalesce(
            round_div(unscaled("_price_sum", 2), F.col("_priced_lines") * F.lit(100), 6, "decimal(24,6)"), F.lit(0)
        ).cast("decimal(24,6)").alias("avg_selling_price"),
        F.coalesce("total_discounts_given", _zero()).cast("decimal(28,2)").alias("total_discounts_given"),
        F.coalesce(pct("_discounted_lines", "_lines", 2, "decimal(5,2)"), F.lit(0)).cast("decimal(5,2)")
        .alias("pct_orders_discounted"),
        F.round(revenue - F.col("cost_price") * units, 2).cast("decimal(28,2)").alias("total_gross_profit"),
        F.col("times_ordered").isNotNull().alias("has_been_ordered"),
        _price_tier(F.col("retail_price")).alias("price_tier"),
        _performance_tier(revenue).alias("performance_tier"),
        reviews_n.alias("review_count"),
        five.alias("five_star_count"),
        one.alias("one_star_count"),
        F.coalesce(pct(five - one, reviews_n, 2, "decimal(7,2)"), F.lit(0)).cast("decimal(7,2)").alias("review_score"),
        avg_rating.alias("avg_rating"),
        F.coalesce(avg_rating >= 4.5, F.lit(False)).alias("is_top_rated"),
        ((revenue >= 500) & (F.coalesce(avg_rating, F.lit(0)) < 3)).alias("has_quality_alert"),
    )


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share orders, with how much more often than by chance (``lift`` above 1).

    ``items`` are cleaned order lines; a product counts once per order.  Pairs are only formed within an order and are
    counted before they are shuffled.
    """
    lines = items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    other = lines.withColumnRenamed("product_id", "other_product_id")
    pairs = lines.join(other, "order_id").where("product_id < other_product_id").groupBy("product_id", "other_product_id")
    totals = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_orders"))
    others = totals.select(F.col("product_id").alias("other_product_id"), F.col("product_orders").alias("other_orders"))
    counted = pairs.agg(F.count(F.lit(1)).alias("orders_together")).join(totals, "product_id").join(others, "other_product_id")
    orders = lines.agg(F.count_distinct("order_id")).scalar()
    chance = F.col("product_orders").cast("double") * F.col("other_orders")
    return counted.select(
        "product_id", "other_product_id", "orders_together", "product_orders", "other_orders",
        (F.col("orders_together").cast("double") * orders / chance).alias("lift"),
    )
