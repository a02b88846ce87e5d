"""Schemas and column layouts shared by every job."""

from pyspark.sql import types as T

# The eight fields of one transaction, in message order.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("tx_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("store", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
    ]
)
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

# Same field names, every value kept as its raw JSON text; used to tell a
# missing field apart from one whose value had the wrong type.
RAW_TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in TRANSACTION_SCHEMA.fields]
)

# Columns the scoring adds and the alert files keep.
ALERT_EXTRA_COLUMNS = ["risk_score", "risk_level", "triggered_rules", "processed_at"]
ALERT_COLUMNS = TRANSACTION_COLUMNS + ALERT_EXTRA_COLUMNS
RULE_COLUMNS = ["rule_high_amount", "rule_electronics", "rule_night", "rule_electronics_high"]

# An alert as produced by the scoring job (event time still text).
ALERT_SCHEMA = T.StructType(
    TRANSACTION_SCHEMA.fields
    + [
        T.StructField("risk_score", T.IntegerType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("triggered_rules", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

# An alert as read back from the archive: event time typed as a wall-clock time.
ARCHIVED_ALERT_SCHEMA = T.StructType(
    [
        T.StructField("tx_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("store", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("risk_score", T.IntegerType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("triggered_rules", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

# Columns of a message as the stream source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Lines of archived CSV files: one row per line, line 0 marking a zero-byte file.
ALERT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Value domains the transaction producer emits (Polish words are data).
CATEGORIES = ["elektronika", "odzież", "żywność", "książki", "sport"]
STORES = ["Warszawa", "Kraków", "Gdańsk", "Wrocław", "Poznań"]
PAYMENT_METHODS = ["karta", "blik", "przelew", "gotówka"]

DEFAULT_TOPIC = "transactions"
