"""Column lists, declared schemas and gold rename maps of every layer."""

from __future__ import annotations

from pyspark.sql import types as T

_LONG, _INT, _DBL, _STR, _DATE, _TS = (T.LongType(), T.IntegerType(), T.DoubleType(),
                                       T.StringType(), T.DateType(), T.TimestampType())

# The 30 source columns of a raw sale line, in landing order, with their types.
SOURCE_FIELDS = [
    ("Transaction_ID", _LONG), ("Customer_ID", _LONG), ("Name", _STR), ("Email", _STR),
    ("Phone", _STR), ("Address", _STR), ("City", _STR), ("State", _STR),
    ("Zipcode", _INT), ("Country", _STR), ("Age", _INT), ("Gender", _STR),
    ("Income", _STR), ("Customer_Segment", _STR), ("Date", _STR), ("Year", _INT),
    ("Month", _STR), ("Time", _STR), ("Total_Purchases", _DBL), ("Amount", _DBL),
    ("Total_Amount", _DBL), ("Product_Category", _STR), ("Product_Brand", _STR),
    ("Product_Type", _STR), ("products", _STR), ("Feedback", _STR), ("Ratings", _DBL),
    ("Shipping_Method", _STR), ("Payment_Method", _STR), ("Order_Status", _STR),
]
SOURCE_COLUMNS = [name for name, _ in SOURCE_FIELDS]

RAW_FIELDS = SOURCE_FIELDS + [("ingested_at", _TS)]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]

# Bronze and silver wide table: the source columns with Date as a date, then
# the three enrichment columns.
WIDE_FIELDS = [(n, _DATE if n == "Date" else t) for n, t in SOURCE_FIELDS] + [
    ("Ship_Date", _DATE), ("Delivery_Date", _DATE), ("Product_ID", _LONG)]
WIDE_COLUMNS = [name for name, _ in WIDE_FIELDS]

# Entity splits of the wide table; each keeps Transaction_ID.
CUSTOMER_SPLIT = ["Customer_ID", "Name", "Email", "Phone", "Address", "City", "State",
                  "Zipcode", "Country", "Age", "Gender", "Income", "Customer_Segment",
                  "Feedback", "Ratings", "Transaction_ID", "Product_ID"]
ORDER_SPLIT = ["Transaction_ID", "Date", "Ship_Date", "Delivery_Date", "Year", "Month",
               "Time", "Total_Purchases", "Amount", "Total_Amount", "Shipping_Method",
               "Payment_Method", "Order_Status", "Product_ID", "Customer_ID"]
PRODUCT_SPLIT = ["Product_ID", "products", "Product_Category", "Product_Brand",
                 "Product_Type", "Customer_ID", "Transaction_ID"]

# Columns cast to whole numbers when silver is cleaned.
LONG_COLUMNS = ["Transaction_ID", "Customer_ID", "Product_ID"]
INT_COLUMNS = ["Zipcode", "Age", "Year", "Birth_Year"]

# Gold renames of the wide table, the customer, order and product tables.
GOLD_WIDE_RENAMES = {
    "Transaction_ID": "order_id", "Name": "customer_name", "Date": "order_date",
    "Ship_Date": "ship_date", "Delivery_Date": "delivery_date", "Year": "order_year",
    "Month": "order_month", "Time": "order_time",
    "Total_Purchases": "order_total_purchases", "Amount": "order_amount",
    "Total_Amount": "order_total_amount", "products": "product_name",
    "Product_ID": "product_id",
}
GOLD_CUSTOMER_RENAMES = {
    "Transaction_ID": "order_id", "Product_ID": "product_id", "Name": "customer_name",
    "Email": "customer_email", "Phone": "customer_phone",
}
GOLD_ORDER_RENAMES = {
    "Transaction_ID": "order_id", "Product_ID": "product_id", "Date": "order_date",
    "Ship_Date": "ship_date", "Delivery_Date": "delivery_date", "Year": "order_year",
    "Month": "order_month", "Time": "order_time",
    "Total_Purchases": "order_total_purchases", "Amount": "price",
    "Total_Amount": "order_total_amount", "Shipping_Method": "shipping_method",
    "Payment_Method": "payment_method", "Order_Status": "order_status",
}
GOLD_PRODUCT_RENAMES = {
    "Transaction_ID": "order_id", "Product_ID": "product_id", "products": "product_name",
}

GOLD_WIDE_COLUMNS = [GOLD_WIDE_RENAMES.get(c, c) for c in WIDE_COLUMNS]
GOLD_CUSTOMER_COLUMNS = [GOLD_CUSTOMER_RENAMES.get(c, c) for c in CUSTOMER_SPLIT]
GOLD_ORDER_COLUMNS = [GOLD_ORDER_RENAMES.get(c, c) for c in ORDER_SPLIT]
GOLD_PRODUCT_COLUMNS = [GOLD_PRODUCT_RENAMES.get(c, c) for c in PRODUCT_SPLIT]

# Fulfilment lags per customer segment: days from sale to shipping, then the
# two equally likely days from shipping to delivery.
FULFILMENT_RULES = {
    "Regular": (4, (2, 3)),
    "Premium": (3, (1, 2)),
    "New": (4, (3, 4)),
}

# Accepted text forms of a raw sale date.
SALE_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")

# Text a CSV field may hold to mean "missing".
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "None", "NaN")


def struct_of(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMA = struct_of(RAW_FIELDS)
WIDE_SCHEMA = struct_of(WIDE_FIELDS)
