"""Builders of small made-up inputs for the tests."""

from __future__ import annotations

import datetime as dt

FETCH_DDL = (
    "fetch_id bigint, url string, fetched_at timestamp, http_status int, content_type string, "
    "etag string, body binary, error string"
)


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, day, hour, 0, 0)


def fetch(fid, url, body, day=1, status=200, ctype="text/html", hour=0, error=None):
    data = body.encode("utf-8") if isinstance(body, str) else body
    return (fid, url, ts(day, hour), status, ctype, None, data if status is not None else None, error)


def fetches_df(spark, rows):
    return spark.createDataFrame(rows, FETCH_DDL)
