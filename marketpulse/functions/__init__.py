"""Column builders: every function returns a Spark ``Column`` and runs inside codegen."""

from marketpulse.functions.labels import display_name, segment_label, value_label
from marketpulse.functions.parsing import count_text, parse_count, parse_iso_date, valid_count
from marketpulse.functions.periods import GRAINS, period_columns
from marketpulse.functions.ratios import ieee_ratio, nan_to_null

__all__ = [
    "GRAINS",
    "count_text",
    "display_name",
    "ieee_ratio",
    "nan_to_null",
    "parse_count",
    "parse_iso_date",
    "period_columns",
    "segment_label",
    "valid_count",
    "value_label",
]
