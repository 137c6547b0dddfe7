"""Fixed schemas of the marketplace tables.

Raw schemas describe the tables as they are exported (zip columns named per
table, city names as typed).  Conformed schemas are the shared join
convention: every zip column is called ``zip_code_prefix_id`` and the
geolocation city is folded to ASCII.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_DDL = {
    "market_orders": (
        "order_id STRING, customer_id STRING, order_status STRING, "
        "order_purchase_timestamp TIMESTAMP_NTZ, order_approved_at TIMESTAMP_NTZ, "
        "order_delivered_carrier_date TIMESTAMP_NTZ, "
        "order_delivered_customer_date TIMESTAMP_NTZ, "
        "order_estimated_delivery_date TIMESTAMP_NTZ"
    ),
    "order_customers": (
        "customer_id STRING, customer_unique_id STRING, customer_zip_code_prefix INT, "
        "customer_city STRING, customer_state STRING"
    ),
    "order_reviews": (
        "review_id STRING, order_id STRING, review_score INT, "
        "review_comment_title STRING, review_comment_message STRING, "
        "review_creation_date TIMESTAMP_NTZ, review_answer_timestamp TIMESTAMP_NTZ"
    ),
    "order_items": (
        "order_id STRING, order_item_id INT, product_id STRING, seller_id STRING, "
        "shipping_limit_date TIMESTAMP_NTZ, price DOUBLE, freight_value DOUBLE"
    ),
    "order_payments": (
        "order_id STRING, payment_sequential INT, payment_type STRING, "
        "payment_installments INT, payment_value DOUBLE"
    ),
    "products": (
        "product_id STRING, product_category_name STRING, product_name_length DOUBLE, "
        "product_description_length DOUBLE, product_photos_qty DOUBLE, "
        "product_weight_g DOUBLE, product_length_cm DOUBLE, product_height_cm DOUBLE, "
        "product_width_cm DOUBLE"
    ),
    "sellers": (
        "seller_id STRING, seller_zip_code_prefix INT, seller_city STRING, "
        "seller_state STRING"
    ),
    "geolocation": (
        "geolocation_zip_code_prefix INT, geolocation_lat DOUBLE, geolocation_lng DOUBLE, "
        "geolocation_city STRING, geolocation_state STRING"
    ),
    "category_names": (
        "product_category_name STRING, product_category_name_english STRING"
    ),
}

# Raw zip column of each table that carries one; conforming renames it.
ZIP_COLUMNS = {
    "order_customers": "customer_zip_code_prefix",
    "sellers": "seller_zip_code_prefix",
    "geolocation": "geolocation_zip_code_prefix",
}

ZIP_KEY = "zip_code_prefix_id"

# The five tables every dashboard figure needs, and those loaded on request.
CORE_TABLES = ("market_orders", "order_customers", "order_reviews", "sellers", "geolocation")
EXTRA_TABLES = ("order_items", "order_payments", "products")


def raw_schema(table: str) -> StructType:
    """The fixed schema of a raw table."""
    return StructType.fromDDL(RAW_DDL[table])


def conformed_schema(table: str) -> StructType:
    """The schema after the zip column is renamed to the shared key."""
    schema = raw_schema(table)
    zip_col = ZIP_COLUMNS.get(table)
    if zip_col is None:
        return schema
    fields = []
    for field in schema.fields:
        if field.name == zip_col:
            field = field.__class__(ZIP_KEY, field.dataType, field.nullable)
        fields.append(field)
    return StructType(fields)
