"""Schema definitions for all stored tables.

Products from the *premium* shop (the left side of a pair) are matched against products from the
*budget* shop (the right side).
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PREMIUM = "premium"
BUDGET = "budget"

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
DECIMAL4 = DecimalType(18, 4)


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def make_text_schema(*names: str) -> StructType:
    """Build a schema of nullable string columns."""
    return make_schema(**dict.fromkeys(names, TEXT))


SHOP_PAGES = make_schema(
    page_id=LONG,
    source=TEXT,
    kind=TEXT,
    url=TEXT,
    subcategory=TEXT,
    fetched_at=TIMESTAMP,
    html=TEXT,
)
UPLOAD_FILES = make_schema(
    upload_id=LONG, file_name=TEXT, uploaded_at=TIMESTAMP, body=TEXT
)

PREMIUM_LISTING = make_text_schema(
    "brand", "series", "product_type", "price", "uvp_price", "base_price", "url"
)
PREMIUM_DETAIL = make_text_schema("url", "brand", "product_name", "ingredients")
BUDGET_LISTING = make_text_schema(
    "subcategory",
    "brand",
    "name",
    "price",
    "base_price",
    "rating",
    "review_count",
    "availability",
    "gtin",
    "dan",
    "product_url",
    "image_url",
)
BUDGET_DETAIL = make_text_schema(
    "url",
    "brand",
    "product_name",
    "price",
    "base_price",
    "rating",
    "review_count",
    "ingredients",
)
BUDGET_MERGED = make_text_schema(
    "product_url",
    "brand",
    "product_name",
    "price",
    "ingredients",
    "rating_search",
    "review_count_search",
)
CATALOG_DROPS = make_schema(
    record_id=LONG,
    source=TEXT,
    drop_date=DATE,
    arrived_at=TIMESTAMP,
    **dict.fromkeys(BUDGET_MERGED.names, TEXT),
)

SILVER = make_schema(
    product_id=TEXT,
    source=TEXT,
    brand=TEXT,
    product_name=TEXT,
    price_eur=DOUBLE,
    url=TEXT,
    ingredient=TEXT,
    position=INT,
)
GOLD = make_schema(
    left_id=TEXT,
    right_id=TEXT,
    left_product_name=TEXT,
    left_brand=TEXT,
    left_price_eur=DOUBLE,
    left_url=TEXT,
    right_product_name=TEXT,
    right_brand=TEXT,
    right_price_eur=DOUBLE,
    right_url=TEXT,
    cosine_similarity=DOUBLE,
    rank=INT,
)
SERVED_MATCH = make_schema(
    rank=INT,
    right_product_name=TEXT,
    right_brand=TEXT,
    right_price_eur=DECIMAL4,
    right_url=TEXT,
    cosine_similarity=DECIMAL4,
)
SERVING = make_schema(
    left_product_name=TEXT,
    left_brand=TEXT,
    left_price_eur=DECIMAL4,
    left_url=TEXT,
    n_matches=LONG,
    top_matches=ArrayType(SERVED_MATCH),
)

INGREDIENT_SYNONYMS = make_text_schema("spelling", "preferred")
SAVED_SEARCHES = make_schema(
    search_id=LONG, search_text=TEXT, brand=TEXT, min_similarity=DOUBLE
)
