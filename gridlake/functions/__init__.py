"""Column helpers: each returns a native Spark ``Column``; none is a Python UDF."""

from gridlake.functions.dates import (
    OPEN_END_DATE,
    add_years,
    as_date,
    daily_index_name,
    date_parts,
    has_ended,
    is_open_ended,
    whole_years,
)
from gridlake.functions.lists import format_list, parse_list_column
from gridlake.functions.parse import (
    flag_to_boolean,
    is_bad_date,
    is_bad_number,
    normalise_label,
    parse_date,
    parse_number,
)

__all__ = [
    "OPEN_END_DATE",
    "add_years",
    "as_date",
    "daily_index_name",
    "date_parts",
    "flag_to_boolean",
    "format_list",
    "has_ended",
    "is_bad_date",
    "is_bad_number",
    "is_open_ended",
    "normalise_label",
    "parse_date",
    "parse_list_column",
    "parse_number",
    "whole_years",
]
