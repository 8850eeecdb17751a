"""Column-level functions: pure expressions that stay inside whole-stage codegen."""

from tremor.functions.columns import (
    classify_significance,
    coordinate,
    epoch_ms_to_timestamp,
    feed_url,
    normalize_magtype,
    parse_count_body,
    split_coordinates,
    utc_date,
    utc_midnight,
)

__all__ = [
    "classify_significance",
    "coordinate",
    "epoch_ms_to_timestamp",
    "feed_url",
    "normalize_magtype",
    "parse_count_body",
    "split_coordinates",
    "utc_date",
    "utc_midnight",
]
