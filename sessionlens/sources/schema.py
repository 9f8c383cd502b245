"""Declared schemas of the event export and the configuration tables.

The export is read with these schemas instead of inferring one, so a shard
suffix such as ``20250601`` stays a string and nested bags keep their types.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# One typed value of a parameter bag entry; a sender fills one of the slots.
PARAM_VALUE_TYPE = StructType(
    [
        StructField("string_value", StringType()),
        StructField("int_value", LongType()),
        StructField("double_value", DoubleType()),
    ]
)

# A parameter bag: an ordered list of (key, typed value); keys may repeat.
PARAMS_TYPE = ArrayType(
    StructType([StructField("key", StringType()), StructField("value", PARAM_VALUE_TYPE)])
)

ITEM_TYPE = StructType(
    [
        StructField("item_category", StringType()),
        StructField("item_variant", StringType()),
        StructField("item_params", PARAMS_TYPE),
    ]
)

EVENT_SCHEMA = StructType(
    [
        StructField("shard", StringType()),
        StructField("event_date", StringType()),
        StructField("event_timestamp", LongType()),
        StructField("event_name", StringType()),
        StructField("user_pseudo_id", StringType()),
        StructField("event_params", PARAMS_TYPE),
        StructField("event_server_timestamp_offset", LongType()),
        StructField("user_first_touch_timestamp", LongType()),
        StructField(
            "device",
            StructType(
                [
                    StructField("category", StringType()),
                    StructField("operating_system", StringType()),
                    StructField(
                        "web_info",
                        StructType(
                            [
                                StructField("browser", StringType()),
                                StructField("hostname", StringType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
        StructField(
            "geo",
            StructType([StructField("country", StringType()), StructField("city", StringType())]),
        ),
        StructField("platform", StringType()),
        StructField(
            "traffic_source",
            StructType(
                [
                    StructField("source", StringType()),
                    StructField("medium", StringType()),
                    StructField("name", StringType()),
                ]
            ),
        ),
        StructField("ecommerce", StructType([StructField("transaction_id", StringType())])),
        StructField("items", ArrayType(ITEM_TYPE)),
    ]
)

CHANNEL_RULES_SCHEMA = StructType(
    [
        StructField("medium_pattern", StringType()),
        StructField("source_pattern", StringType()),
        StructField("channel_group", StringType()),
    ]
)

BRAND_RULES_SCHEMA = StructType(
    [
        StructField("rule_order", IntegerType()),
        StructField("url_token", StringType()),
        StructField("brand_label", StringType()),
    ]
)

CATEGORY_LABELS_SCHEMA = StructType(
    [
        StructField("slug", StringType()),
        StructField("label", StringType()),
        StructField("master_group", StringType()),
    ]
)
