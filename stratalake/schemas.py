"""Column names, types and required headers of every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# Whole numbers of the warehouse NUMBER type: the widest exact integer Spark has.
NUMBER = T.DecimalType(38, 0)
NUMBER_SQL = "decimal(38,0)"

# Business columns of each entity, in table order (also the required CSV header names).
CUSTOMER_COLUMNS = ["CUSTOMER_ID", "FIRST_NAME", "LAST_NAME", "EMAIL", "COUNTRY",
                    "SIGNUP_DATE", "STATUS"]
ORDER_COLUMNS = ["ORDER_ID", "CUSTOMER_ID", "ORDER_DATE", "AMOUNT", "STATUS"]

REQUIRED_COLUMNS = {"customers": CUSTOMER_COLUMNS, "orders": ORDER_COLUMNS}

# Which business columns are coerced, and how.
NUMBER_COLUMNS = {"customers": ["CUSTOMER_ID"], "orders": ["ORDER_ID", "CUSTOMER_ID", "AMOUNT"]}
DATE_COLUMNS = {"customers": ["SIGNUP_DATE"], "orders": ["ORDER_DATE"]}

CUSTOMER_SCHEMA = T.StructType([
    T.StructField("CUSTOMER_ID", NUMBER),
    T.StructField("FIRST_NAME", T.StringType()),
    T.StructField("LAST_NAME", T.StringType()),
    T.StructField("EMAIL", T.StringType()),
    T.StructField("COUNTRY", T.StringType()),
    T.StructField("SIGNUP_DATE", T.DateType()),
    T.StructField("STATUS", T.StringType()),
])

ORDER_SCHEMA = T.StructType([
    T.StructField("ORDER_ID", NUMBER),
    T.StructField("CUSTOMER_ID", NUMBER),
    T.StructField("ORDER_DATE", T.DateType()),
    T.StructField("AMOUNT", NUMBER),
    T.StructField("STATUS", T.StringType()),
])

ENTITY_SCHEMAS = {"customers": CUSTOMER_SCHEMA, "orders": ORDER_SCHEMA}

# The raw tables add the load time as their last column.
LOAD_TS = "LOAD_TS"
RAW_DDL = {
    "customers": ("CUSTOMER_ID DECIMAL(38,0), FIRST_NAME STRING, LAST_NAME STRING, EMAIL STRING, "
                  "COUNTRY STRING, SIGNUP_DATE DATE, STATUS STRING, "
                  "LOAD_TS TIMESTAMP_NTZ DEFAULT localtimestamp()"),
    "orders": ("ORDER_ID DECIMAL(38,0), CUSTOMER_ID DECIMAL(38,0), ORDER_DATE DATE, "
               "AMOUNT DECIMAL(38,0), STATUS STRING, LOAD_TS TIMESTAMP_NTZ DEFAULT localtimestamp()"),
}

# Columns of the published customer_orders view, in order.
VIEW_COLUMNS = ["CUSTOMER_ID", "FIRST_NAME", "LAST_NAME", "COUNTRY", "ORDER_ID", "ORDER_DATE", "AMOUNT"]

# Landing tables: each feed line carries its file (batch) and line number.
FEED_TABLES = {"customers": "customer_feed", "orders": "order_feed"}
LINE_KEYS = ["batch_id", "line_no"]

# Ordering of lines by arrival: file landing time, then batch, then line.
LANDING_ORDER = ["landed_at", "batch_id", "line_no"]
