"""Builders of made-up landed pages for tests (all ids, names and values are invented)."""

from __future__ import annotations

import datetime as dt
import json

PAGE_DDL = "tenant_id string, resource string, load_id bigint, page_no int, landed_at timestamp, request string, body string"
T0 = dt.datetime(2024, 1, 1, 2, 0, 0)


def page(tenant, resource, load_id, page_no, records, landed=None, request=None, body=None):
    text = body if body is not None else json.dumps({"data": records, "paging": {}})
    return (tenant, resource, load_id, page_no, landed or T0, json.dumps(request) if request else None, text)


def insight(ad_id, day, spend="1.00", impressions="100", clicks="2", reach="50", **extra):
    rec = {
        "campaign_id": "10", "adset_id": "20", "ad_id": ad_id, "date_start": day, "date_stop": day,
        "reach": reach, "impressions": impressions, "clicks": clicks, "spend": spend,
    }
    rec.update(extra)
    return {k: v for k, v in rec.items() if v is not None}


def window(since, until):
    return {"level": "ad", "time_increment": 1, "since": since, "until": until, "breakdowns": []}


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGE_DDL)
