"""Field lists and column layouts of every table the pipeline maintains.

The payment event is one flat JSON object with 45 keys. Each key is read as
text and then cast to the column type below, so the whole warehouse derives
its schema from this one list and nothing is ever inferred from the data.
"""

from __future__ import annotations

from dataclasses import dataclass

STRING = "string"
DECIMAL = "decimal(18,2)"
INT = "int"
BOOLEAN = "boolean"
TIMESTAMP = "timestamp_ntz"
JSON = "json"  # nested value kept as JSON text


@dataclass(frozen=True)
class PayloadField:
    key: str  # JSON key in the message
    column: str  # column name in the flattened table
    kind: str  # one of the type constants above

    @property
    def spark_type(self) -> str:
        return STRING if self.kind == JSON else self.kind


# The 45 payload keys of a payment event, in message order, with their column
# types. 'timestamp' is the event time and is renamed transaction_timestamp.
_PAYLOAD = [
    ("transaction_id", STRING),
    ("customer_id", STRING),
    ("merchant_id", STRING),
    ("transaction_amount", DECIMAL),
    ("currency", STRING),
    ("timestamp", TIMESTAMP),
    ("payment_method", STRING),
    ("transaction_status", STRING),
    ("transaction_type", STRING),
    ("customer_email", STRING),
    ("customer_phone", STRING),
    ("customer_location", STRING),
    ("customer_account_created", TIMESTAMP),
    ("customer_risk_score", DECIMAL),
    ("customer_previous_fraud", BOOLEAN),
    ("ip_address", STRING),
    ("ip_geolocation", JSON),
    ("device_id", STRING),
    ("device_type", STRING),
    ("device_os", STRING),
    ("browser", STRING),
    ("is_vpn", BOOLEAN),
    ("login_attempts_last_24h", INT),
    ("failed_login_attempts", INT),
    ("password_change_recent", BOOLEAN),
    ("account_age_days", INT),
    ("transaction_count_last_7d", INT),
    ("average_transaction_amount_last_7d", DECIMAL),
    ("shipping_address_mismatch", BOOLEAN),
    ("is_fraud", BOOLEAN),
    ("fraud_score", DECIMAL),
    ("chargeback_flag", BOOLEAN),
    ("velocity_risk_flag", BOOLEAN),
    ("geolocation_risk_flag", BOOLEAN),
    ("device_risk_flag", BOOLEAN),
    ("payment_method_risk_flag", BOOLEAN),
    ("account_risk_flag", BOOLEAN),
    ("external_blacklist_flag", BOOLEAN),
    ("coupon_code_used", STRING),
    ("promotion_id", INT),
    ("merchant_category", STRING),
    ("session_id", STRING),
    ("cart_value", DECIMAL),
    ("referrer_url", STRING),
    ("browser_fingerprint", STRING),
]

PAYLOAD_FIELDS: list[PayloadField] = [
    PayloadField(key, "transaction_timestamp" if key == "timestamp" else key, kind)
    for key, kind in _PAYLOAD
]
PAYLOAD_KEYS: list[str] = [f.key for f in PAYLOAD_FIELDS]
FIELD_BY_COLUMN: dict[str, PayloadField] = {f.column: f for f in PAYLOAD_FIELDS}

# JSON type each key is sent with: numbers for ids, amounts, scores, counts
# and promotion id; booleans for the flags; an object for the geolocation;
# strings for everything else.
_NUMBER_KEYS = {
    "customer_id",
    "merchant_id",
    "transaction_amount",
    "customer_risk_score",
    "login_attempts_last_24h",
    "failed_login_attempts",
    "account_age_days",
    "transaction_count_last_7d",
    "average_transaction_amount_last_7d",
    "fraud_score",
    "promotion_id",
    "cart_value",
}


def sent_json_type(field: PayloadField) -> str:
    if field.key in _NUMBER_KEYS:
        return "number"
    if field.kind == BOOLEAN:
        return "boolean"
    if field.kind == JSON:
        return "object"
    return "string"


LANDING_COLUMNS = ["id", "topic", "message", "received_at"]

RAW_COLUMNS = ["id", "topic", *[f.column for f in PAYLOAD_FIELDS], "received_at"]

STG_TRANSACTIONS_COLUMNS = [
    "transaction_id",
    "customer_id",
    "device_id",
    "merchant_id",
    "transaction_amount",
    "currency",
    "transaction_timestamp",
    "payment_method",
    "transaction_status",
    "transaction_type",
    "fraud_score",
    "is_fraud",
    "chargeback_flag",
    "velocity_risk_flag",
    "geolocation_risk_flag",
    "device_risk_flag",
    "payment_method_risk_flag",
    "account_risk_flag",
    "external_blacklist_flag",
    "cart_value",
    "promotion_id",
    "merchant_category",
    "coupon_code_used",
    "received_at",
]

STG_BEHAVIOR_COLUMNS = [
    "transaction_id",
    "login_attempts_last_24h",
    "failed_login_attempts",
    "password_change_recent",
    "account_age_days",
    "transaction_count_last_7d",
    "average_transaction_amount_last_7d",
    "shipping_address_mismatch",
    "received_at",
]

CUSTOMER_PROFILE_COLUMNS = [
    "customer_email",
    "customer_phone",
    "customer_location",
    "customer_account_created",
    "customer_risk_score",
    "customer_previous_fraud",
]

STG_CUSTOMERS_COLUMNS = ["customer_id", *CUSTOMER_PROFILE_COLUMNS, "received_at"]

DEVICE_COLUMNS = [
    "device_id",
    "device_type",
    "device_os",
    "browser",
    "is_vpn",
    "ip_address",
    "ip_geolocation",
]

STG_DEVICES_COLUMNS = [*DEVICE_COLUMNS, "received_at"]

MERCHANT_COLUMNS = ["merchant_id", "merchant_category"]

DIM_CUSTOMER_COLUMNS = ["customer_id", *CUSTOMER_PROFILE_COLUMNS, "load_date", "current_flag"]

# Attributes whose change rewrites a customer dimension row. The account
# creation time is carried but deliberately not compared.
CUSTOMER_TRACKED_COLUMNS = [
    "customer_email",
    "customer_phone",
    "customer_location",
    "customer_risk_score",
    "customer_previous_fraud",
]

FCT_TRANSACTIONS_COLUMNS = [
    "transaction_id",
    "transaction_amount",
    "currency",
    "transaction_timestamp",
    "payment_method",
    "transaction_status",
    "transaction_type",
    "fraud_score",
    "is_fraud",
    "chargeback_flag",
    "velocity_risk_flag",
    "geolocation_risk_flag",
    "device_risk_flag",
    "payment_method_risk_flag",
    "account_risk_flag",
    "external_blacklist_flag",
    "cart_value",
    "promotion_id",
    "coupon_code_used",
    "customer_id",
    "merchant_id",
]

SUMMARY_COLUMNS = [
    "customer_id",
    "total_transactions",
    "total_fraud",
    "avg_fraud_score",
    "last_transaction_date",
]

# The risk flags carried by each event, in the order reports list them.
RISK_FLAGS = [
    "velocity_risk_flag",
    "geolocation_risk_flag",
    "device_risk_flag",
    "payment_method_risk_flag",
    "account_risk_flag",
    "external_blacklist_flag",
    "chargeback_flag",
]

# Allowed values of the categorical payload fields, as the producer sends them.
ALLOWED_VALUES: dict[str, list[str]] = {
    "currency": ["USD"],
    "payment_method": ["Credit Card", "PayPal", "Bank Transfer"],
    "transaction_status": ["approved", "declined", "pending"],
    "transaction_type": ["purchase", "refund", "withdrawal"],
    "merchant_category": ["Electronics", "Fashion", "Food", "Gaming"],
    "device_type": ["Mobile", "Desktop", "Tablet"],
    "device_os": ["Windows", "iOS", "Android"],
}

# Table names, layer by layer, in the order a refresh builds them.
LAYERS: dict[str, list[str]] = {
    "raw": ["raw_transactions"],
    "staging": ["stg_transactions", "stg_behavior", "stg_customers", "stg_devices", "stg_merchants"],
    "marts": ["dim_customer", "dim_device", "dim_merchant", "fct_transactions"],
}
SUMMARY_VIEW = "vw_customer_fraud_summary"
TABLE_NAMES: list[str] = [t for tables in LAYERS.values() for t in tables]
LAYER_OF: dict[str, str] = {t: layer for layer, tables in LAYERS.items() for t in tables}
# Tables kept beside the models: quarantined values, and the landing side.
LAYER_OF.update(
    {
        "raw_transactions_rejects": "raw",
        "landing_messages": "landing",
        "landing_rejects": "landing",
        "consumer_positions": "landing",
    }
)
