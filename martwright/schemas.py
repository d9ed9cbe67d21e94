"""Table schemas shared by the jobs."""

from pyspark.sql import types as T

RAW_COLUMNS = [
    "id",
    "sale_date",
    "product_name",
    "quantity",
    "price",
    "category",
    "customer_email",
    "region",
    "discount_percent",
    "status",
    "rating",
]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

LANDING_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
    ]
)

STRUCTURED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType(), True),
        T.StructField("sale_date", T.DateType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("price", T.DecimalType(10, 2), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("customer_email", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("discount_percent", T.DecimalType(5, 2), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("rating", T.DecimalType(3, 1), True),
    ]
)

FACT_COLUMNS = [
    "id",
    "sale_date",
    "product_id",
    "product_name",
    "category_id",
    "category_name",
    "customer_email_id",
    "customer_email",
    "region_id",
    "region_name",
    "status_id",
    "status_name",
    "quantity",
    "price",
    "discount_percent",
    "rating",
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("sale_date", T.DateType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("category_id", T.LongType(), True),
        T.StructField("category_name", T.StringType(), True),
        T.StructField("customer_email_id", T.LongType(), True),
        T.StructField("customer_email", T.StringType(), True),
        T.StructField("region_id", T.LongType(), True),
        T.StructField("region_name", T.StringType(), True),
        T.StructField("status_id", T.LongType(), True),
        T.StructField("status_name", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("price", T.DecimalType(10, 2), True),
        T.StructField("discount_percent", T.DecimalType(5, 2), True),
        T.StructField("rating", T.DecimalType(3, 1), True),
    ]
)

CHECK_LOG_SCHEMA = T.StructType(
    [
        T.StructField("check_id", T.LongType(), True),
        T.StructField("check_type", T.StringType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("execution_date", T.TimestampNTZType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("error_message", T.StringType(), True),
    ]
)

CHECK_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("check_type", T.StringType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("error_message", T.StringType(), True),
    ]
)


def dimension_schema(key: str) -> T.StructType:
    return T.StructType(
        [T.StructField("id", T.LongType(), True), T.StructField(key, T.StringType(), True)]
    )
