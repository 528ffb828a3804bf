"""Column builders shared by the jobs. Each returns a native Spark ``Column``."""

from incidentlens.functions.timestamps import (
    parse_timestamp, is_iso_datetime, repair_datetime, whole_seconds,
    report_delay_days, utc_date,
)
from incidentlens.functions.names import normalize_name, normalize_name_column
from incidentlens.functions.geometry import make_point, plain_decimal, point_to_wkt
from incidentlens.functions.markers import category_color, marker_label

__all__ = [
    "parse_timestamp", "is_iso_datetime", "repair_datetime", "whole_seconds",
    "report_delay_days", "utc_date", "normalize_name", "normalize_name_column",
    "make_point", "plain_decimal", "point_to_wkt", "category_color", "marker_label",
]
