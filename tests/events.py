"""Builders of small, hand-made event rows for unit tests."""

from __future__ import annotations

from pyspark.sql import Row

from sessionlens.sources.schema import EVENT_SCHEMA

HOST = "www.northtrail.example"


def param(key, s=None, i=None, d=None):
    return Row(key=key, value=Row(string_value=s, int_value=i, double_value=d))


def item(sku=None, category=None, variant=None, lob=None, catalog=None, sku_str=None):
    params = []
    if sku is not None:
        params.append(param("item_sku", i=sku))
    if sku_str is not None:
        params.append(param("item_sku", s=sku_str))
    if lob is not None:
        params.append(param("line_of_business", s=lob))
    if catalog is not None:
        params.append(param("item_catalog", s=catalog))
    return Row(item_category=category, item_variant=variant, item_params=params)


def event(
    day="20251201",
    name="page_view",
    user="1.1",
    sid=100,
    url=None,
    host=HOST,
    shard=None,
    params=(),
    items=None,
    source=None,
    medium=None,
    campaign=None,
    transaction=None,
    ts=0,
):
    bag = []
    if sid is not None:
        bag.append(param("ga_session_id", i=sid))
    if url is not None:
        bag.append(param("page_location", s=url))
    bag.extend(params)
    return (
        shard or day,
        day,
        ts,
        name,
        user,
        bag,
        None,
        None,
        Row(category="desktop", operating_system="x", web_info=Row(browser="b", hostname=host)),
        None,
        "WEB",
        Row(source=source, medium=medium, name=campaign),
        Row(transaction_id=transaction),
        items,
    )


def frame(spark, rows):
    return spark.createDataFrame(list(rows), EVENT_SCHEMA)
