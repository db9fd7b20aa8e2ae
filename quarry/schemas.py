"""Fixed record layouts of the inputs.

Retail exports are headerless comma-separated files whose fields are known only by position.
Incident exports are CSV files with the header line below.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(18, 2)

# Raw lines with their place: file and 1-based line number.
LINES_SCHEMA = "src_file string, line_no int, line string"

ORDERS_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("order_date", StringType()),
        StructField("order_customer_id", LongType()),
        StructField("order_status", StringType()),
    ]
)

ORDER_ITEMS_SCHEMA = StructType(
    [
        StructField("order_item_id", LongType()),
        StructField("order_item_order_id", LongType()),
        StructField("order_item_product_id", LongType()),
        StructField("order_item_quantity", IntegerType()),
        StructField("order_item_subtotal", MONEY),
        StructField("order_item_price", MONEY),
    ]
)

PRODUCTS_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
    ]
)

# Customer records carry more fields than the jobs read; only the first three are named.
CUSTOMER_NAME_FIELDS = (
    ("customer_id", 0, "bigint"),
    ("customer_fname", 1, "string"),
    ("customer_lname", 2, "string"),
)

# Header line of an incident export: the 22 field names in file order.
CRIME_HEADER = (
    "ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,"
    "Domestic,Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,"
    "Updated On,Latitude,Longitude,Location"
)

CRIME_FIELDS = tuple(CRIME_HEADER.split(","))


def snake_case(name: str) -> str:
    """'Community Area' -> 'community_area'."""
    return re.sub(r"[^0-9a-z]+", "_", name.lower()).strip("_")


CRIME_COLUMNS = tuple(snake_case(f) for f in CRIME_FIELDS)
