"""Data-quality audits of the landed messages and the tables built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.casts import is_uncastable, seconds_between
from ledgerline.functions.json import json_kind, parse_payload, payload_value, payload_variants, variant_json_type
from ledgerline.operators.partitioning import filter_barrier
from ledgerline.plans.latest import transaction_key
from ledgerline.plans.marts import FULL_MODELS_CTE
from ledgerline.plans.raw import RAW_TRANSACTIONS_CTE, duckdb_cast
from ledgerline.schema import ALLOWED_VALUES, PAYLOAD_FIELDS, PAYLOAD_KEYS, sent_json_type


def landing_document_kinds(landing: DataFrame) -> DataFrame:
    """Landed messages per JSON kind; 'invalid' for text that is not one JSON document."""
    kind = F.coalesce(json_kind("message"), F.lit("invalid"))
    return filter_barrier(landing).groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("rows"))


def object_documents(landing: DataFrame) -> DataFrame:
    return filter_barrier(landing).where(json_kind("message") == "object")


def payload_field_profile(landing: DataFrame) -> DataFrame:
    """Per payload key over object documents: missing, JSON null, wrong JSON type, uncastable.

    One pass: every key's four conditional counts are computed in a single
    aggregation and then unpivoted into 45 rows.
    """
    # Each key as a variant keeps a missing key (SQL NULL) apart from a JSON
    # null and carries the value's JSON type; the casts see the same text as
    # those of the raw table.
    docs = object_documents(landing).select(payload_variants("message").alias("v"), parse_payload("message").alias("p"))
    aggs = [F.count(F.lit(1)).alias("documents")]
    for i, f in enumerate(PAYLOAD_FIELDS):
        v = F.col("v")[f.key]
        kind = variant_json_type(v)
        present = v.isNotNull() & (kind != "null")
        aggs += [
            F.count(F.when(v.isNull(), 1)).alias(f"f{i}_missing"),
            F.count(F.when(kind == "null", 1)).alias(f"f{i}_null"),
            F.count(F.when(present & (kind != sent_json_type(f)), 1)).alias(f"f{i}_type"),
            F.count(F.when(is_uncastable(F.col("p")[f.key], f.kind), 1)).alias(f"f{i}_cast"),
        ]
    wide = docs.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.key).alias("field"),
            F.col("documents").alias("documents"),
            F.col(f"f{i}_missing").alias("missing"),
            F.col(f"f{i}_null").alias("json_null"),
            F.col(f"f{i}_type").alias("wrong_json_type"),
            F.col(f"f{i}_cast").alias("uncastable"),
        )
        for i, f in enumerate(PAYLOAD_FIELDS)
    ]
    return wide.select(F.inline(F.array(*rows)))


def unknown_payload_keys(landing: DataFrame) -> DataFrame:
    """Top-level keys of landed object documents that are not payload keys (schema drift)."""
    docs = object_documents(landing).select(
        "received_at", F.array_distinct(F.json_object_keys("message")).alias("keys")
    )
    known = F.array(*[F.lit(k) for k in PAYLOAD_KEYS])
    extra = docs.select("received_at", F.explode(F.array_except("keys", known)).alias("key_name"))
    return extra.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("documents"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


# The member that holds a document's transaction id, up to its value.
_TRANSACTION_ID = r'("transaction_id"\s*:\s*)"[^"]*"'


def duplicate_transaction_ids(landing: DataFrame) -> DataFrame:
    """Transactions landed more than once, told apart as plain resends or corrections.

    A group is a resend when its messages differ in the spelling of the id at
    most; the same text in another field counts as a difference.
    """
    docs = object_documents(landing).select(
        "received_at", "message", payload_value(parse_payload("message"), "transaction_id").alias("transaction_id")
    )
    docs = docs.where(F.col("transaction_id").isNotNull()).withColumn(
        "transaction_key", transaction_key(F.col("transaction_id"))
    )
    normalised = F.regexp_replace("message", _TRANSACTION_ID, '$1""')
    # Messages are compared through their SHA-256 digests: distinct counts
    # shuffle 32 bytes per row instead of the whole message text.
    grouped = docs.groupBy("transaction_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("transaction_id").alias("spellings"),
        F.countDistinct(F.sha2(F.col("message"), 256)).alias("distinct_messages"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.countDistinct(F.sha2(normalised, 256)).alias("normalised_versions"),
    )
    return grouped.where(F.col("rows") > 1).select(
        "transaction_key",
        "rows",
        "spellings",
        "distinct_messages",
        "first_received_at",
        "last_received_at",
        F.when(F.col("normalised_versions") == 1, "resend").otherwise("correction").alias("kind"),
    )


def out_of_order_arrivals(landing: DataFrame) -> DataFrame:
    """Rows stamped earlier than the row landed just before them (id minus one).

    An equi-join on ``id = previous id + 1`` instead of a global ordered
    window, so the work is spread by id like any other join.
    """
    cur = landing.select("id", "received_at").where(F.col("received_at").isNotNull())
    prev = cur.select(F.col("id").alias("prev_id"), F.col("received_at").alias("prev_received_at"))
    joined = cur.join(prev, cur["id"] == prev["prev_id"] + 1, "inner")
    return joined.where(F.col("received_at") < F.col("prev_received_at")).select(
        "id",
        "received_at",
        "prev_id",
        "prev_received_at",
        seconds_between(F.col("prev_received_at"), F.col("received_at")).alias("seconds_earlier"),
    )


def arrival_bursts(landing: DataFrame) -> DataFrame:
    """Arrival times shared by several landed rows: ties a latest-row choice breaks by id."""
    return (
        landing.where(F.col("received_at").isNotNull())
        .groupBy("received_at")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
        .where(F.col("rows") >= 2)
    )


def enum_value_audit(raw: DataFrame) -> DataFrame:
    """Every value of the categorical fields as sent, its frequency, and whether it is allowed."""
    pairs = F.inline(
        F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in ALLOWED_VALUES])
    )
    counted = raw.select(pairs).groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))
    allowed: Column = F.lit(False)
    for f, values in ALLOWED_VALUES.items():
        allowed = allowed | ((F.col("field") == f) & F.col("value").isin(values))
    return counted.withColumn("canonical", F.coalesce(allowed, F.lit(False)))


def unmatched_fact_lookups(stg_transactions: DataFrame, dim_customer: DataFrame, dim_merchant: DataFrame) -> DataFrame:
    """Staged rows whose customer or merchant id finds no dimension row (NULL fact keys)."""
    customers = dim_customer.select(F.col("customer_id").cast("string").alias("_c")).where("_c is not null").distinct()
    merchants = dim_merchant.select(F.col("merchant_id").alias("_m")).where("_m is not null").distinct()
    t = stg_transactions.select("transaction_id", "customer_id", "merchant_id")
    t = t.join(customers.withColumn("_chit", F.lit(True)), t["customer_id"] == customers["_c"], "left")
    t = t.join(merchants.withColumn("_mhit", F.lit(True)), t["merchant_id"] == merchants["_m"], "left")
    flagged = t.select(
        "transaction_id",
        "customer_id",
        "merchant_id",
        (F.col("customer_id").isNull() | F.col("_chit").isNotNull()).alias("customer_matched"),
        (F.col("merchant_id").isNull() | F.col("_mhit").isNotNull()).alias("merchant_matched"),
    )
    return flagged.where(~F.col("customer_matched") | ~F.col("merchant_matched"))


def merchant_category_conflicts(stg_transactions: DataFrame, fct_transactions: DataFrame) -> DataFrame:
    """Merchants staged under several categories, and the fact rows this multiplies."""
    staged = (
        stg_transactions.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(
            F.array_sort(F.collect_set("merchant_category")).alias("categories"),
            F.count(F.lit(1)).alias("staged_rows"),
        )
        .where(F.size("categories") >= 2)
    )
    facts = (
        fct_transactions.where(F.col("merchant_id").isNotNull())
        .groupBy(F.col("merchant_id").alias("_m"))
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    joined = staged.join(facts, staged["merchant_id"] == facts["_m"], "left")
    return joined.select(
        "merchant_id", "categories", "staged_rows", F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows")
    )


def customer_key_collisions(dim_customer: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Numeric customer keys held by several dimension rows, with the id spellings behind them."""
    held = (
        dim_customer.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= 2)
    )
    spellings = (
        stg_customers.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").try_cast("bigint").alias("_k"))
        .agg(F.array_sort(F.collect_set("customer_id")).alias("spellings"))
    )
    joined = held.join(spellings, held["customer_id"] == spellings["_k"], "left")
    return joined.select("customer_id", "rows", "spellings")


# Reference SQL (DuckDB, tables as views under their names) for the audits
# whose result plain SQL states exactly.
ARRIVAL_BURSTS_SQL = """
SELECT received_at, COUNT(*) AS rows, MIN(id) AS min_id, MAX(id) AS max_id
FROM landing_messages
WHERE received_at IS NOT NULL
GROUP BY received_at
HAVING COUNT(*) >= 2
"""

OUT_OF_ORDER_ARRIVALS_SQL = """
SELECT c.id, c.received_at, p.id AS prev_id, p.received_at AS prev_received_at,
       CAST(date_diff('microsecond', c.received_at, p.received_at) AS DOUBLE) / 1e6 AS seconds_earlier
FROM landing_messages c
JOIN landing_messages p ON p.id = c.id - 1
WHERE c.received_at IS NOT NULL AND p.received_at IS NOT NULL AND c.received_at < p.received_at
"""

LANDING_GATE_SQL = """
SELECT COUNT(*) AS landing_rows FROM landing_messages
"""

LANDING_DOCUMENT_KINDS_SQL = """
SELECT CASE WHEN message IS NULL OR NOT json_valid(message) THEN 'invalid'
            ELSE CASE json_type(message) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                 WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                 ELSE 'number' END END AS kind,
       COUNT(*) AS rows
FROM landing_messages
GROUP BY 1
"""

UNKNOWN_PAYLOAD_KEYS_SQL = RAW_TRANSACTIONS_CTE + """
, keyed AS (
  SELECT DISTINCT id, received_at, unnest(json_keys(message)) AS key_name FROM docs WHERE is_object
)
SELECT key_name, COUNT(*) AS documents, MIN(received_at) AS first_seen, MAX(received_at) AS last_seen
FROM keyed
WHERE key_name NOT IN ({known})
GROUP BY 1
""".replace("{known}", ", ".join(f"'{k}'" for k in PAYLOAD_KEYS))

DUPLICATE_TRANSACTION_IDS_SQL = RAW_TRANSACTIONS_CTE + """
, d AS (
  SELECT docs.id, docs.received_at, docs.message, texts.t_transaction_id AS transaction_id
  FROM docs JOIN texts ON texts.id = docs.id
  WHERE docs.is_object AND texts.t_transaction_id IS NOT NULL
)
SELECT lower(trim(transaction_id)) AS transaction_key, COUNT(*) AS rows,
       COUNT(DISTINCT transaction_id) AS spellings, COUNT(DISTINCT message) AS distinct_messages,
       MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at,
       CASE WHEN COUNT(DISTINCT regexp_replace(message, '("transaction_id"\\s*:\\s*)"[^"]*"', '\\1""', 'g')) = 1
            THEN 'resend' ELSE 'correction' END AS kind
FROM d
GROUP BY 1
HAVING COUNT(*) > 1
"""

ENUM_VALUE_AUDIT_SQL = RAW_TRANSACTIONS_CTE + """
, pairs AS (
{pairs}
)
SELECT field, value, COUNT(*) AS rows, COALESCE(CASE field {allowed} END, false) AS canonical
FROM pairs
GROUP BY 1, 2
""".replace(
    "{pairs}", "\n  UNION ALL\n".join(f"  SELECT '{f}' AS field, {f} AS value FROM raw_transactions" for f in ALLOWED_VALUES)
).replace(
    "{allowed}",
    " ".join(f"WHEN '{f}' THEN value IN ({', '.join(repr(v) for v in vs)})" for f, vs in ALLOWED_VALUES.items()),
)

UNMATCHED_FACT_LOOKUPS_SQL = FULL_MODELS_CTE + """
, flagged AS (
  SELECT t.transaction_id, t.customer_id, t.merchant_id,
         (t.customer_id IS NULL OR EXISTS (
            SELECT 1 FROM dim_customer c WHERE CAST(c.customer_id AS VARCHAR) = t.customer_id)) AS customer_matched,
         (t.merchant_id IS NULL OR EXISTS (
            SELECT 1 FROM dim_merchant m WHERE m.merchant_id = t.merchant_id)) AS merchant_matched
  FROM stg_transactions t
)
SELECT * FROM flagged WHERE NOT customer_matched OR NOT merchant_matched
"""

MERCHANT_CATEGORY_CONFLICTS_SQL = FULL_MODELS_CTE + """
, staged AS (
  SELECT merchant_id, list_sort(list(DISTINCT merchant_category) FILTER (WHERE merchant_category IS NOT NULL))
           AS categories,
         COUNT(*) AS staged_rows
  FROM stg_transactions WHERE merchant_id IS NOT NULL GROUP BY 1
)
SELECT s.merchant_id, s.categories, s.staged_rows,
       (SELECT COUNT(*) FROM fct_transactions f WHERE f.merchant_id = s.merchant_id) AS fact_rows
FROM staged s
WHERE len(s.categories) >= 2
"""

CUSTOMER_KEY_COLLISIONS_SQL = FULL_MODELS_CTE + """
, held AS (
  SELECT customer_id, COUNT(*) AS rows FROM dim_customer WHERE customer_id IS NOT NULL
  GROUP BY 1 HAVING COUNT(*) >= 2
),
spelled AS (
  SELECT TRY_CAST(trim(customer_id) AS BIGINT) AS k, list_sort(list(DISTINCT customer_id)) AS spellings
  FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT h.customer_id, h.rows, s.spellings FROM held h LEFT JOIN spelled s ON s.k = h.customer_id
"""

_DUCKDB_SENT_TYPES = {
    "number": "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')",
    "boolean": "('BOOLEAN')",
    "object": "('OBJECT')",
    "string": "('VARCHAR')",
}


def _profile_row_sql(field) -> str:
    member = f"json_extract(message, '$.{field.key}')"
    present = f"json_type({member}) <> 'NULL'"
    if field.kind in ("string", "json"):
        uncastable = "0"
    else:
        cast = duckdb_cast(f"t_{field.column}", field.kind)
        uncastable = f"COUNT(*) FILTER (WHERE t_{field.column} IS NOT NULL AND {cast} IS NULL)"
    return (
        f"SELECT '{field.key}' AS field, COUNT(*) AS documents,\n"
        f"  COUNT(*) FILTER (WHERE {member} IS NULL) AS missing,\n"
        f"  COUNT(*) FILTER (WHERE json_type({member}) = 'NULL') AS json_null,\n"
        f"  COUNT(*) FILTER (WHERE {present} AND json_type({member}) NOT IN {_DUCKDB_SENT_TYPES[sent_json_type(field)]})"
        " AS wrong_json_type,\n"
        f"  {uncastable} AS uncastable\nFROM objects"
    )


PAYLOAD_FIELD_PROFILE_SQL = (
    RAW_TRANSACTIONS_CTE
    + ", objects AS (SELECT docs.message, texts.* FROM docs JOIN texts ON texts.id = docs.id WHERE docs.is_object)\n"
    + "\nUNION ALL\n".join(_profile_row_sql(f) for f in PAYLOAD_FIELDS)
)
