"""The flatten checked row by row against a plain-Python reading of every message."""

import decimal
import json
import os
import re
from datetime import datetime

import pytest

from ledgerline.plans.raw import raw_transactions, raw_transactions_rejects
from ledgerline.schema import PAYLOAD_FIELDS
from ledgerline.sources.tables import read_landing

D = decimal.Decimal
_TS = re.compile(
    r"\s*(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?)?(Z|[+-]\d{2}:?\d{2})?\s*"
)


def _text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value)
    return value


def _cast(text, kind):
    """(value, failed) for one payload text under the column's conversion rules."""
    if text is None:
        return None, False
    if kind == "decimal(18,2)":
        try:
            d = D(text.strip())
        except decimal.InvalidOperation:
            return None, True
        if not d.is_finite():
            return None, True
        q = d.quantize(D("0.01"), rounding=decimal.ROUND_HALF_UP)
        return (None, True) if abs(q) >= D(10) ** 16 else (q, False)
    if kind == "int":
        if re.fullmatch(r"\s*[+-]?\d+\s*", text) and -(2**31) <= int(text) < 2**31:
            return int(text), False
        return None, True
    if kind == "boolean":
        low = text.lower()
        return (True, False) if low == "true" else (False, False) if low == "false" else (None, True)
    if kind == "timestamp_ntz":
        m = _TS.fullmatch(text)
        if not m:
            return None, True
        y, mo, d, h, mi, s, f, _ = m.groups()
        try:
            micros = int((f or "0")[:6].ljust(6, "0"))
            return datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micros), False
        except ValueError:
            return None, True
    return text, False


def _expected(rows):
    raw, rejects = {}, set()
    for r in rows:
        try:
            doc = json.loads(r.message, parse_float=str, parse_int=str)
        except (TypeError, ValueError):
            doc = None
        values, bad = {}, False
        for f in PAYLOAD_FIELDS:
            if not isinstance(doc, dict):
                values[f.column] = None
                continue
            v = doc.get(f.key)
            text = json.dumps(v) if f.kind == "json" and v is not None else _text(v)
            value, failed = _cast(text, "string" if f.kind == "json" else f.kind)
            if failed:
                bad = True
                rejects.add((r.id, f.column, text))
            values[f.column] = value
        if not bad:
            raw[r.id] = values
    return raw, rejects


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flatten_matches_python(spark, data_root, folder):
    landing = read_landing(spark, os.path.join(data_root, folder, "landing_messages.parquet"))
    want_raw, want_rejects = _expected(landing.collect())
    got = {r.id: r for r in raw_transactions(landing).collect()}
    assert set(got) == set(want_raw)
    assert {(r.id, r.field, r.value_text) for r in raw_transactions_rejects(landing).collect()} == want_rejects
    for rid, values in want_raw.items():
        row = got[rid]
        for column, value in values.items():
            if column == "ip_geolocation" and value is not None:
                assert json.loads(row[column]) == json.loads(value), (rid, column)
            else:
                assert row[column] == value, (rid, column)
