"""Column-level building blocks: text folding, time parsing, status rules, labels."""

from backlogkit.functions.formats import br_datetime, br_days, br_month, br_number, br_percent
from backlogkit.functions.status import classify_status, status_from_rank, status_rank
from backlogkit.functions.text import (
    ascii_fold,
    blank_to_null,
    clean_equipment,
    normalize_header,
    office_key,
    trim_ws,
)
from backlogkit.functions.timestamps import (
    NULL_TOKENS,
    days_between,
    month_start,
    parse_mixed_timestamp,
    scrub_null_token,
    with_parsed_times,
)

__all__ = [
    "NULL_TOKENS", "ascii_fold", "blank_to_null", "br_datetime", "br_days", "br_month",
    "br_number", "br_percent", "classify_status", "clean_equipment", "days_between",
    "month_start", "normalize_header", "office_key", "parse_mixed_timestamp",
    "scrub_null_token", "status_from_rank", "with_parsed_times", "status_rank", "trim_ws",
]
