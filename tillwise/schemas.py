"""Declared schemas of the input tables, and the column lists derived from them."""

from pyspark.sql.types import StructType

LEDGER_SCHEMA = (
    StructType()
    .add("id", "long")
    .add("transaction_id", "string")
    .add("customer", "string")
    .add("region", "string")
    .add("category", "string")
    .add("unit_price", "double")
    .add("quantity", "integer")
    .add("timestamp", "string")
    .add("payment_method", "string")
)

_FEED_ENVELOPE_SCHEMA = (
    StructType()
    .add("change_id", "long")
    .add("sent_at", "timestamp_ntz")
    .add("change_type", "string")
)
FEED_SCHEMA = StructType([*_FEED_ENVELOPE_SCHEMA, *LEDGER_SCHEMA])

TILL_LINES_SCHEMA = (
    StructType()
    .add("line_id", "long")
    .add("file_name", "string")
    .add("line_no", "integer")
    .add("line_text", "string")
)

REVIEWS_SCHEMA = (
    StructType()
    .add("review_id", "long")
    .add("id", "long")
    .add("reviewed_at", "timestamp_ntz")
    .add("is_faulty", "integer")
)

SEGMENT_RULES_SCHEMA = (
    StructType()
    .add("rule_id", "long")
    .add("rule_set", "string")
    .add("priority", "integer")
    .add("min_r", "integer")
    .add("max_r", "integer")
    .add("min_f", "integer")
    .add("max_f", "integer")
    .add("min_m", "integer")
    .add("max_m", "integer")
    .add("segment", "string")
)

LEDGER_COLUMNS = tuple(LEDGER_SCHEMA.names)
PURCHASE_COLUMNS = tuple(name for name in LEDGER_COLUMNS if name != "id")
ENRICHED_COLUMNS = (*LEDGER_COLUMNS, "revenue", "event_time")
