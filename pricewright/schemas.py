"""Explicit schemas of every table the jobs read or write.

Every reader passes one of these schemas, so a file whose columns or types
drift fails loudly instead of being silently re-inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Source contracts, 18 columns in table order.
CONTRACT_FIELDS = [
    ("contract_num", S),
    ("transaction_date", T.TimestampNTZType()),
    ("form_id", L),
    ("brand", S),
    ("model", S),
    ("sub_model", S),
    ("size", S),
    ("color", S),
    ("hardware", S),
    ("material", S),
    ("picture_url", S),
    ("condition", S),
    ("year_stamp_holo_dc", S),
    ("product_year", S),
    ("estimate_amount", L),
    ("actual_price", L),
    ("status", I),
    ("actualprice_status", I),
]
CONTRACT_SCHEMA = _struct(CONTRACT_FIELDS)
CONTRACT_COLUMNS = [n for n, _ in CONTRACT_FIELDS]

# Bronze keeps the first 16 source columns (the two status flags are dropped).
BRONZE_COLUMNS = CONTRACT_COLUMNS[:16]
BRONZE_SCHEMA = _struct(CONTRACT_FIELDS[:16])

# Gold pricing mart, 19 columns in order.
MART_FIELDS = [
    ("contract_num", S),
    ("transaction_date", T.DateType()),
    ("form_id", L),
    ("brand", S),
    ("model", S),
    ("sub_model", S),
    ("size", S),
    ("color", S),
    ("hardware", S),
    ("material", S),
    ("picture_url", S),
    ("condition", S),
    ("product_year", S),
    ("estimate_amount", L),
    ("color_segment", S),
    ("year_letter", S),
    ("product_year_segment", S),
    ("condition_score", T.DoubleType()),
    ("condition_segment", S),
]
MART_SCHEMA = _struct(MART_FIELDS)
MART_COLUMNS = [n for n, _ in MART_FIELDS]

# Notebook gold table: the mart without transaction_date and picture_url.
BRAND_RULES_COLUMNS = [c for c in MART_COLUMNS if c not in ("transaction_date", "picture_url")]

# Wide loan table, 32 columns in table order.
LOAN_FIELDS = [
    ("form_id", L),
    ("transaction_date", T.TimestampType()),
    ("contract_num", S),
    ("data_source", S),
    ("jewelry_type", S),
    ("type", S),
    ("brand", S),
    ("model", S),
    ("sub_model", S),
    ("size", S),
    ("color", S),
    ("hardware", S),
    ("material", S),
    ("code", S),
    ("year_stamp_holo_dc", S),
    ("product_year", S),
    ("condition", S),
    ("accessory", S),
    ("accessory_info", S),
    ("duration", T.ShortType()),
    ("estimate_amount", T.DecimalType(20, 2)),
    ("received_amount", T.DecimalType(20, 2)),
    ("picture_url", S),
    ("status", T.ShortType()),
    ("editor", S),
    ("updated_at", T.TimestampNTZType()),
    ("actual_price", I),
    ("actualprice_status", T.ShortType()),
    ("actualprice_editor", S),
    ("used_price", T.ShortType()),
    ("condition_backup", S),
    ("year_letter", S),
]
LOAN_SCHEMA = _struct(LOAN_FIELDS)

# Notebook silver layer: 14 selected loan columns.
LOAN_SILVER_TEXT = [
    "contract_num", "brand", "model", "sub_model", "size", "color", "hardware",
    "material", "condition", "year_stamp_holo_dc", "product_year",
]
LOAN_SILVER_COLUMNS = [
    "contract_num", "form_id", "brand", "model", "sub_model", "size", "color", "hardware",
    "material", "condition", "year_stamp_holo_dc", "product_year", "estimate_amount",
    "actual_price",
]

COLOR_SCHEMA = _struct([("brand", S), ("color", S), ("color_segment", S)])
YEAR_CODE_SCHEMA = _struct([("shape_type", S), ("letter", S), ("year", I)])
DOCUMENT_SCHEMA = _struct([("doc_name", S), ("version", S), ("body", S)])

FEED_RESPONSE_SCHEMA = _struct([
    ("response_id", L),
    ("requested_at", T.TimestampType()),
    ("date_from", T.DateType()),
    ("date_to", T.DateType()),
    ("http_status", I),
    ("body", S),
])

# Report source keys and the target column each one fills, in target order.
FEED_KEY_MAP = [
    ("เลขที่สัญญา", "contract_no"),
    ("ประเภทสัญญา", "contract_type"),
    ("ประเภท", "item_type"),
    ("ยี่ห้อ", "brand"),
    ("รุ่น", "model"),
    ("ขนาด", "size"),
    ("สี", "color"),
    ("ฮาร์ดแวร์", "hardware"),
    ("วัสดุ", "material"),
    ("ปี", "year"),
    ("holodc", "holodc"),
    ("ชื่อ", "first_name"),
    ("นามสกุล", "last_name"),
    ("วงเงินอนุมัติ", "approved_amount"),
    ("วันที่โอน", "transfer_date"),
    ("โปรโมชั่นโค้ด", "promo_code"),
    ("รายละเอียด", "details"),
    ("รูปภาพ", "image_url"),
]
FEED_KEY_COLUMN = "เลขที่สัญญา"
FEED_AMOUNT_KEY = "วงเงินอนุมัติ"
FEED_DATE_KEY = "วันที่โอน"

FEED_TARGET_FIELDS = [
    ("contract_no", S),
    ("contract_type", S),
    ("item_type", S),
    ("brand", S),
    ("model", S),
    ("size", S),
    ("color", S),
    ("hardware", S),
    ("material", S),
    ("year", S),
    ("holodc", S),
    ("first_name", S),
    ("last_name", S),
    ("approved_amount", T.DoubleType()),
    ("transfer_date", T.DateType()),
    ("promo_code", S),
    ("details", S),
    ("image_url", S),
    ("ingested_at", T.TimestampType()),
]
FEED_TARGET_SCHEMA = _struct(FEED_TARGET_FIELDS)
FEED_TARGET_COLUMNS = [n for n, _ in FEED_TARGET_FIELDS]

PRICING_SNAPSHOT_SCHEMA = MART_SCHEMA

# Archive of the mart: whole tables, told apart by the day they were published.
MART_VERSION_SCHEMA = _struct([("published_on", T.DateType()), *MART_FIELDS])

# Table name -> schema, for the project's own Parquet tables.
TABLE_SCHEMAS = {
    "contract_records": CONTRACT_SCHEMA,
    "loan_records": LOAN_SCHEMA,
    "color_segments": COLOR_SCHEMA,
    "year_codes": YEAR_CODE_SCHEMA,
    "mapping_documents": DOCUMENT_SCHEMA,
    "feed_responses": FEED_RESPONSE_SCHEMA,
    "feed_target": FEED_TARGET_SCHEMA,
    "pricing_snapshot": PRICING_SNAPSHOT_SCHEMA,
    "mart_versions": MART_VERSION_SCHEMA,
}
