"""Declared schemas of the landed source tables.

Reading under a declared schema keeps types stable when files drift and lets the
scan prune columns without inference passes.
"""

from pyspark.sql import types as T

STAFF_SNAPSHOT = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("snapshot_at", T.TimestampNTZType()),
    T.StructField("national_id_number", T.StringType()),
    T.StructField("contact_id", T.LongType()),
    T.StructField("login_id", T.StringType()),
    T.StructField("manager_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("birth_date", T.StringType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("hire_date", T.TimestampNTZType()),
    T.StructField("salaried_flag", T.BooleanType()),
    T.StructField("vacation_hours", T.ShortType()),
    T.StructField("sick_leave_hours", T.ShortType()),
    T.StructField("current_flag", T.BooleanType()),
    T.StructField("rowguid", T.BinaryType()),
    T.StructField("modified_date", T.TimestampNTZType()),
])

PRODUCT_SNAPSHOT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("snapshot_at", T.TimestampNTZType()),
    T.StructField("name", T.StringType()),
    T.StructField("product_number", T.StringType()),
    T.StructField("make_flag", T.BooleanType()),
    T.StructField("finished_goods_flag", T.BooleanType()),
    T.StructField("color", T.StringType()),
    T.StructField("safety_stock_level", T.ShortType()),
    T.StructField("reorder_point", T.ShortType()),
    T.StructField("standard_cost", T.DoubleType()),
    T.StructField("list_price", T.DoubleType()),
    T.StructField("size", T.StringType()),
    T.StructField("size_unit_measure_code", T.StringType()),
    T.StructField("weight_unit_measure_code", T.StringType()),
    T.StructField("weight", T.DecimalType(8, 2)),
    T.StructField("days_to_manufacture", T.IntegerType()),
    T.StructField("product_line", T.StringType()),
    T.StructField("class", T.StringType()),
    T.StructField("style", T.StringType()),
    T.StructField("subcategory_id", T.LongType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("sell_start_date", T.TimestampNTZType()),
    T.StructField("sell_end_date", T.TimestampNTZType()),
    T.StructField("discontinued_date", T.TimestampNTZType()),
    T.StructField("rowguid", T.BinaryType()),
    T.StructField("modified_date", T.TimestampNTZType()),
])

PRODUCT_MODEL = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("catalog_description", T.StringType()),
    T.StructField("instructions", T.StringType()),
    T.StructField("rowguid", T.BinaryType()),
    T.StructField("modified_date", T.TimestampNTZType()),
])

PRODUCT_SUBCATEGORY = T.StructType([
    T.StructField("subcategory_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("rowguid", T.BinaryType()),
    T.StructField("modified_date", T.TimestampNTZType()),
])

PRODUCT_CATEGORY = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("rowguid", T.BinaryType()),
    T.StructField("modified_date", T.TimestampNTZType()),
])

PO_HEADER = T.StructType([
    T.StructField("purchase_order_id", T.LongType()),
    T.StructField("revision_number", T.ByteType()),
    T.StructField("status", T.ByteType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("vendor_id", T.LongType()),
    T.StructField("ship_method_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("ship_date", T.TimestampNTZType()),
    T.StructField("subtotal", T.DoubleType()),
    T.StructField("tax_amt", T.DoubleType()),
    T.StructField("freight", T.DoubleType()),
    T.StructField("total_due", T.DoubleType()),
    T.StructField("modified_date", T.TimestampNTZType()),
])

PO_LINE = T.StructType([
    T.StructField("purchase_order_id", T.LongType()),
    T.StructField("purchase_order_detail_id", T.LongType()),
    T.StructField("due_date", T.TimestampNTZType()),
    T.StructField("order_qty", T.ShortType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("line_total", T.DoubleType()),
    T.StructField("received_qty", T.DecimalType(8, 2)),
    T.StructField("rejected_qty", T.DecimalType(8, 2)),
    T.StructField("stocked_qty", T.DecimalType(9, 2)),
    T.StructField("modified_date", T.TimestampNTZType()),
])

# The incident file as read: a header row and twelve columns bound by position.
INCIDENT_COLUMNS = [
    "year", "incident_date", "route", "operator", "group_name", "garage", "borough",
    "injury_result", "event_type", "victim_category", "victim_sex", "victim_age",
]

BUS_INCIDENT = T.StructType(
    [T.StructField("year", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in INCIDENT_COLUMNS[1:]]
)

POST = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("annotated_sentiment", T.StringType()),
])

STOP_WORD = T.StructType([T.StructField("word", T.StringType())])

LEMMA_FORM = T.StructType([
    T.StructField("form", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

POLARITY_WORD = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("polarity", T.DoubleType()),
    T.StructField("factor", T.DoubleType()),
])

BY_TABLE = {
    "staff_snapshots": STAFF_SNAPSHOT,
    "product_snapshots": PRODUCT_SNAPSHOT,
    "product_models": PRODUCT_MODEL,
    "product_subcategories": PRODUCT_SUBCATEGORY,
    "product_categories": PRODUCT_CATEGORY,
    "po_headers": PO_HEADER,
    "po_lines": PO_LINE,
    "bus_incidents": BUS_INCIDENT,
    "posts": POST,
    "stop_words": STOP_WORD,
    "lemma_forms": LEMMA_FORM,
    "polarity_words": POLARITY_WORD,
}
