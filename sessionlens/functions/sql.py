"""Parameter-bag lookups as SQL functions, for queries written in Spark SQL.

After :func:`register_sql_functions`, ``spark.sql`` can call
``string_param(event_params, 'page_location')``,
``int_param(event_params, 'ga_session_id')`` and
``double_param(event_params, 'value')`` with the same first-entry, one-slot
semantics as the Column builders.  They are SQL-bodied temporary functions,
so they inline into the plan like built-in expressions: no Python runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

BAG_TYPE = (
    "ARRAY<STRUCT<key: STRING, value: STRUCT<string_value: STRING, int_value: BIGINT, double_value: DOUBLE>>>"
)
_LOOKUPS = {
    "string_param": ("STRING", "string_value"),
    "int_param": ("BIGINT", "int_value"),
    "double_param": ("DOUBLE", "double_value"),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create the temporary SQL functions in ``spark``; returns their names."""
    for name, (result_type, slot) in _LOOKUPS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(params {BAG_TYPE}, param_key STRING) "
            f"RETURNS {result_type} "
            f"RETURN get(params, array_position(params.key, param_key) - 1).value.{slot}"
        )
    return list(_LOOKUPS)
