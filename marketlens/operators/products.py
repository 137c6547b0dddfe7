"""Product catalogue with English category names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import safe_divide

# Money is summed as decimals with cents, so totals do not depend on order.
MONEY = "decimal(18,2)"


def products_with_english_category(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Each product with its category's English name (NULL without a translation).

    The translation table is a short fixed list, so Spark's size check
    broadcasts it to the product scan; a larger table would be joined by
    sort-merge instead.
    """
    return products.select("product_id", "product_category_name").join(
        english_names(category_names), "product_category_name", "left"
    ).select("product_id", "product_category_name", "product_category_name_english")


def english_names(category_names: DataFrame) -> DataFrame:
    """One English name per Portuguese category, even if a category repeats."""
    return category_names.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("product_category_name_english")
    )


def freight_share_by_category(items: DataFrame, products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Per product category, what freight costs relative to the goods.

    Columns: the category's Portuguese and English names, ``nb_items``,
    ``total_price``, ``total_freight``, ``freight_share`` (freight over price,
    NULL without a price) and ``free_share`` (items shipped free).  Items
    without a known category are one row.  Items are summed per product
    before they meet the products, so a best seller is one row per task.
    """
    per_product = items.groupBy("product_id").agg(
        F.count("*").alias("nb_items"),
        F.sum(F.col("price").cast(MONEY)).alias("price"),
        F.sum(F.col("freight_value").cast(MONEY)).alias("freight"),
        F.count_if(F.col("freight_value") == 0).alias("free"),
    )
    sums = (
        per_product.join(products.select("product_id", "product_category_name"), "product_id", "left")
        .groupBy("product_category_name")
        .agg(*(F.sum(c).alias(c) for c in ("nb_items", "price", "freight", "free")))
    )
    price, freight = F.col("price").cast("double"), F.col("freight").cast("double")
    return sums.join(english_names(category_names), "product_category_name", "left").select(
        "product_category_name", "product_category_name_english", "nb_items",
        price.alias("total_price"), freight.alias("total_freight"),
        safe_divide(freight, price).alias("freight_share"),
        safe_divide(F.col("free"), F.col("nb_items")).alias("free_share"),
    )
