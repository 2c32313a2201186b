"""Result comparison helpers: order-insensitive, tolerant to float rounding."""

import datetime
import math

from pyspark.sql import Row


def norm(v, digits=7):
    if isinstance(v, Row):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def canon(rows, digits=7):
    return sorted((norm(r, digits) for r in rows), key=repr)


def assert_same_rows(got, expected, digits=7):
    g = canon(got, digits)
    e = canon(expected, digits)
    if g != e:
        gs, es = set(map(repr, g)), set(map(repr, e))
        only_g = [x for x in g if repr(x) not in es][:5]
        only_e = [x for x in e if repr(x) not in gs][:5]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; only in result: {only_g}; "
                             f"only in expected: {only_e}")
