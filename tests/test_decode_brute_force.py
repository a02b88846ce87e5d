"""decode_messages against a plain-Python decoder that follows the decoding
rules literally, over every message of the given tables."""

import json
import math
import os
from collections import Counter

import pytest

from alertwise.plans import jobs

TEXT_FIELDS = ["tx_id", "user_id", "category", "store", "payment_method", "timestamp"]
ORDER = ["tx_id", "user_id", "amount", "category", "store", "payment_method", "hour", "timestamp"]
# Spellings of the special double values that a JSON string may carry.
SPECIAL = {"NaN": math.nan, "Infinity": math.inf, "+Infinity": math.inf, "-Infinity": -math.inf,
           "INF": math.inf, "+INF": math.inf, "-INF": -math.inf}


class Number(str):
    """A JSON number token, kept as written."""


def expected(value):
    empty = (None,) * 8
    if value is None:
        return empty
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, parse_float=Number, parse_int=Number, parse_constant=Number)
    except ValueError:
        return empty
    if not isinstance(obj, dict):
        return empty
    out = {}
    for k in TEXT_FIELDS:
        x = obj.get(k)
        if x is None:
            out[k] = None
        elif isinstance(x, bool):
            out[k] = "true" if x else "false"
        elif isinstance(x, (dict, list)):
            out[k] = json.dumps(x, separators=(",", ":"))
        else:
            out[k] = str(x)
    a = obj.get("amount")
    if type(a) is Number:
        out["amount"] = SPECIAL.get(a, None) if a in SPECIAL else float(a)
    elif isinstance(a, str) and a in SPECIAL:
        out["amount"] = SPECIAL[a]
    else:
        out["amount"] = None
    h = obj.get("hour")
    is_int = type(h) is Number and h.lstrip("-").isdigit()
    out["hour"] = int(h) if is_int and -(2**31) <= int(h) < 2**31 else None
    return tuple(out[k] for k in ORDER)


def _norm(row):
    return tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_plain_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    values = [r.value for r in jobs.raw_messages(spark, data_dir).select("value").collect()]
    want = Counter(_norm(expected(v)) for v in values)
    got = Counter(_norm(tuple(r)) for r in jobs.decode_messages(spark, data_dir).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_field_type_errors_match_plain_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    values = [r.value for r in jobs.raw_messages(spark, data_dir).select("value").collect()]
    want = Counter({k: 0 for k in ORDER})
    for v in values:
        if v is None:
            continue
        try:
            obj = json.loads(bytes(v).decode("utf-8", errors="replace"), parse_float=Number, parse_int=Number,
                             parse_constant=Number)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        decoded = dict(zip(ORDER, expected(v)))
        for k in ORDER:
            if obj.get(k) is not None and decoded[k] is None:
                want[k] += 1
    got = Counter({r.field: r.n_mistyped for r in jobs.field_type_errors(spark, data_dir).collect()})
    assert got == want
