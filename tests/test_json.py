import json

from pyspark.sql import functions as F

from ledgerline.functions.casts import as_boolean, as_decimal, as_integer, as_timestamp
from ledgerline.functions.json import canonical_json, json_field, json_kind, payload_text
from ledgerline.plans.quality import duplicate_transaction_ids, payload_field_profile
from ledgerline.plans.raw import parse_landing, raw_transactions, raw_transactions_rejects


def _python_kind(text):
    if text is None:
        return None

    def refuse(x):
        raise ValueError(x)

    try:
        value = json.loads(text, parse_constant=refuse)
    except ValueError:
        return None
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    return kinds.get(type(value), "number")


TEXTS = [
    '{"a":1}', ' {"a":1} ', '{"a":1} x', '{"a":1}]', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1} {"b":2}',
    "[1,2]", "[1,2]]", "[1] [2]", "7", "7 8", '"s"', '"s" x', "true", "tru", "null", "", "   ", None,
    "{bad", '{"a":1', '{"a":1,"a":2}', '[{"a": 1}]', "-0.5e3", "007", '{"a":"x]y}z"}',
    '{"a": [1, {"b": "]"}]}', '{"a":1}\n', "NaN", "{'a':1}", '{"a":1}, 5]', '{"a":"it\'s"}',
]


def test_json_kind_matches_a_strict_parser(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = {r.t: r.k for r in df.select("t", json_kind("t").alias("k")).collect()}
    for t in TEXTS:
        assert got[t] == _python_kind(t), t


def test_numbers_in_nested_values_stay_numbers(spark):
    doc = '{"browser": {"cart_value": 1.50, "b": [2.50, "3.50"]}, "ip_geolocation": {"at": 1.50}, "customer_id" : -1.50e3, "session_id": "{1.5}"}'
    row = spark.createDataFrame([(doc,)], "m string").select(payload_text("m").alias("p"), json_field("m", "browser").alias("b")).first()
    assert json.loads(row.p.browser) == json.loads(row.b) == {"cart_value": 1.5, "b": [2.5, "3.50"]}
    assert json.loads(row.p.ip_geolocation) == {"at": 1.5}
    assert (row.p.customer_id, row.p.session_id) == ("-1.50e3", "{1.5}")


def test_canonical_form_is_shared_by_equal_values_only(spark):
    same = [
        ['{"a":1,"b":"x"}', '{"b":"\\u0078", "a":1.0}', '{"a":1e0,"b":"x"}', '{"a":10E-1,"b":"x"}', '{"a":2,"b":"x","a":1}'],
        ['{"a":100}', '{"a":1e2}', '{"a":1.00e+2}', '{"a":0.01E4}'],
        ['{"a":[0,0]}', '{"a":[-0.0,0e9]}'],
        ['{"a":1e400}', '{"a":10e399}'],
        ['{"a":"1e2"}'],
        ["{\"a\":1" + "0" * 50 + "}", '{"a":1e50}'],
        ["{\"a\":1" + "0" * 49 + "1}"],
        ['{"a":1e-40,"b":"c: 1e5, \\" 1e5"}', '{"b":"c: 1e5, \\" 1e5","a":0.1e-39}'],
        ['{"a":1e99999999999999999999}'],
    ]
    rows = spark.createDataFrame([(i, t) for i, texts in enumerate(same) for t in texts], "i int, t string")
    forms = {(r.i, r.c) for r in rows.select("i", canonical_json(F.col("t")).alias("c")).collect()}
    assert len(forms) == len(same) == len({c for _, c in forms}) and None not in {c for _, c in forms}


def test_payload_text_reads_values_as_written(spark):
    msg = (
        '{"customer_id": 10009793, "merchant_id": "0010009793", "is_vpn": true, "currency": " usd",'
        ' "transaction_amount": "12.50", "ip_geolocation": "unknown", "promotion_id": null, "extra": 1}'
    )
    row = spark.createDataFrame([(msg,)], "m string").select(payload_text("m").alias("p")).first().p
    assert row["customer_id"] == "10009793"
    assert row["merchant_id"] == "0010009793"
    assert row["is_vpn"] == "true"
    assert row["currency"] == " usd"
    assert row["transaction_amount"] == "12.50"
    assert row["ip_geolocation"] == '"unknown"'
    assert row["promotion_id"] is None and row["session_id"] is None


def test_numbers_keep_their_text_and_repeated_keys_their_last_value(spark):
    # Made-up messages: a long amount, a trailing zero, an exponent, and a place that repeats a key.
    rows = [
        (1, "t", '{"transaction_amount": 1234567890123456.78, "customer_id": 12.50, "cart_value": 1e2}', None),
        (2, "t", '{"ip_geolocation": {"city": "A", "city": "B", "at": 1.50}, "session_id": "\\"cart_value\\": 1.50"}', None),
        (3, "t", '{"promotion_id": 2.0}', None),
    ]
    landing = spark.createDataFrame(rows, "id bigint, topic string, message string, received_at timestamp_ntz")
    raw = {r.id: r for r in raw_transactions(landing).collect()}
    assert (str(raw[1].transaction_amount), raw[1].customer_id, raw[1].cart_value) == ("1234567890123456.78", "12.50", 100)
    assert json.loads(raw[2].ip_geolocation) == {"city": "B", "at": 1.5}
    assert raw[2].session_id == '"cart_value": 1.50'
    assert [(r.id, r.value_text) for r in raw_transactions_rejects(landing).collect()] == [(3, "2.0")]
    profile = {r.field: r.uncastable for r in payload_field_profile(landing).collect()}
    assert profile["promotion_id"] == 1 and sum(profile.values()) == 1
    assert landing.where("id = 1").select(json_field("message", "customer_id")).first()[0] == "12.50"


def test_resends_differ_in_the_id_spelling_only(spark):
    # Made-up messages: the second pair also differs in a session that is spelled like the id.
    rows = [
        (1, "t", '{"transaction_id": "a1", "session_id": "x"}', None),
        (2, "t", '{"transaction_id": "A1", "session_id": "x"}', None),
        (3, "t", '{"transaction_id": "b1", "session_id": "b1"}', None),
        (4, "t", '{"transaction_id": "B1", "session_id": "B1"}', None),
    ]
    landing = spark.createDataFrame(rows, "id bigint, topic string, message string, received_at timestamp_ntz")
    kinds = {r.transaction_key: r.kind for r in duplicate_transaction_ids(landing).collect()}
    assert kinds == {"a1": "resend", "b1": "correction"}


def test_casts(spark):
    df = spark.createDataFrame(
        [("1.005", "3", "TRUE", "2026-03-01T10:00:00Z"), ("12,50", "3.0", "yes", "not-a-time"),
         ("-1.005", " 7 ", "false", "2026-03-01")],
        "d string, i string, b string, t string",
    )
    rows = df.select(
        as_decimal(F.col("d")).cast("string").alias("d"), as_integer(F.col("i")).alias("i"),
        as_boolean(F.col("b")).alias("b"), as_timestamp(F.col("t")).cast("string").alias("t"),
    ).collect()
    assert [r.d for r in rows] == ["1.01", None, "-1.01"]
    assert [r.i for r in rows] == [3, None, 7]
    assert [r.b for r in rows] == [True, None, False]
    assert [r.t for r in rows] == ["2026-03-01 10:00:00", None, "2026-03-01 00:00:00"]


def test_flatten_quarantines_uncastable_rows_and_nulls_non_objects(spark):
    # Made-up landing rows: a good one, an uncastable amount, two non-objects.
    rows = [
        (1, "t", '{"transaction_id": "a", "transaction_amount": 5.5, "is_fraud": "True"}', None),
        (2, "t", '{"transaction_id": "b", "transaction_amount": "N/A", "login_attempts_last_24h": "2.0"}', None),
        (3, "t", "7", None),
        (4, "t", '[{"transaction_id": "c"}]', None),
    ]
    landing = spark.createDataFrame(rows, "id bigint, topic string, message string, received_at timestamp_ntz")
    raw = {r.id: r for r in raw_transactions(landing).collect()}
    assert sorted(raw) == [1, 3, 4]
    assert raw[1].transaction_amount is not None and raw[1].is_fraud is True
    assert raw[3].transaction_id is None and raw[4].transaction_id is None
    rejects = sorted((r.id, r.field, r.value_text) for r in raw_transactions_rejects(landing).collect())
    assert rejects == [(2, "login_attempts_last_24h", "2.0"), (2, "transaction_amount", "N/A")]
    assert len(raw_transactions(landing).columns) == 48
    assert parse_landing(landing).count() == 4


def test_sql_json_field(spark):
    from ledgerline.functions.json import register_sql_functions

    register_sql_functions(spark)
    row = spark.sql("""SELECT json_field('{"a": 5, "b": null}', 'a') AS a, json_field('{"a": 5}', 'b') AS b, json_field('{"a" : 12.50}', 'a') AS c""").first()
    assert (row.a, row.b, row.c) == ("5", None, "12.50")


def test_text_after_a_document_is_never_ignored(spark):
    # Made-up texts: brackets that would close a wrapper early, and brackets inside a document.
    kinds = {'{"a": 1}] x': None, '{"a": 1}} x': None, '{"a": 1}]': None, '{"a": 1},': None, '{"a": [1]}': "object", '{"a": "]"} ': "object"}
    rows = spark.createDataFrame([(t,) for t in kinds], "text string").select("text", json_kind("text").alias("kind"))
    assert {r.text: r.kind for r in rows.collect()} == kinds
