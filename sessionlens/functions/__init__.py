"""Column builders: parameter lookups, URL parsing and labels."""

from sessionlens.functions.labels import (
    flag_label,
    normalize_label,
    parse_day,
    previous_day_key,
    session_key,
)
from sessionlens.functions.params import (
    double_param,
    int_param,
    param_count,
    scalar_param,
    string_param,
)
from sessionlens.functions.patterns import end_anchored, matches
from sessionlens.functions.urls import (
    category_slug,
    page_type,
    is_my_account_path,
    is_pcp_path,
    is_pdp_path,
    is_search_path,
    is_solutions_path,
    page_path,
    strip_origin,
    page_key,
    strip_query,
)

__all__ = [
    "category_slug",
    "page_type",
    "double_param",
    "end_anchored",
    "flag_label",
    "int_param",
    "is_my_account_path",
    "is_pcp_path",
    "is_pdp_path",
    "is_search_path",
    "is_solutions_path",
    "matches",
    "normalize_label",
    "page_path",
    "param_count",
    "parse_day",
    "previous_day_key",
    "scalar_param",
    "session_key",
    "string_param",
    "strip_origin",
    "page_key",
    "strip_query",
]
