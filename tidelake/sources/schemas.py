"""Declared, all-nullable schemas of the raw inputs."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for part in spec.split(","):
        name, typ = part.strip().split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


SHOP_ORDERS = _schema(
    "order_id bigint, customer string, order_date string, category string, amount double, status string"
)
RETAIL_TRANSACTIONS = _schema(
    "id bigint, transaction_id string, customer string, region string, category string, "
    "unit_price double, quantity int, timestamp string, payment_method string"
)
SENSOR_READINGS = _schema(
    "event_id bigint, event_time string, device_id string, temperature double, humidity double, status string"
)
TURBINE_MESSAGES = _schema("msg_seq bigint, enqueued_at timestamp, body string")
PRODUCT_SNAPSHOTS = _schema(
    "snapshot bigint, captured_at timestamp, id string, name string, categoryId string"
)
BINARY_FILES = _schema("path string, modificationTime timestamp, length bigint, content binary")
DOC_MANIFEST = _schema("filename string, title string, category string")
DOC_UPDATES = _schema("update_seq bigint, path string, modificationTime timestamp, length bigint, content binary")
SEARCH_JUDGMENTS = _schema("query_id bigint, path string, chunk_no int, grade int")
SEARCH_QUESTIONS = _schema("query_id bigint, text string")
CAR_LISTINGS = _schema(
    "row_id bigint, make string, fuel_type string, aspiration string, num_doors string, "
    "body_style string, drive_wheels string, engine_size double, horsepower double, "
    "curb_weight double, city_mpg double, highway_mpg double, normalized_losses double, price double"
)

DECLARED = {
    "shop_orders": SHOP_ORDERS,
    "retail_transactions": RETAIL_TRANSACTIONS,
    "sensor_readings": SENSOR_READINGS,
    "turbine_messages": TURBINE_MESSAGES,
    "product_snapshots": PRODUCT_SNAPSHOTS,
    "wind_files": BINARY_FILES,
    "doc_files": BINARY_FILES,
    "doc_manifest": DOC_MANIFEST,
    "doc_updates": DOC_UPDATES,
    "search_questions": SEARCH_QUESTIONS,
    "search_judgments": SEARCH_JUDGMENTS,
    "car_listings": CAR_LISTINGS,
}
