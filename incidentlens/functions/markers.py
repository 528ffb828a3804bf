"""Map-marker colour and label text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker colour for each offense category; any other category is gray.
CATEGORY_COLORS = {
    "ALL OTHER": "blue",
    "PROPERTY CRIME": "red",
    "VIOLENT CRIME": "green",
}
DEFAULT_COLOR = "gray"


def category_color(category: Column) -> Column:
    lookup = F.create_map(*[F.lit(v) for kv in CATEGORY_COLORS.items() for v in kv])
    return F.coalesce(F.try_element_at(lookup, category), F.lit(DEFAULT_COLOR))


def marker_label(zone_name: Column, category: Column, description: Column, neighborhood: Column) -> Column:
    """Popup text of a marker; a missing value shows as empty text."""
    parts = [
        ("Zone: ", zone_name),
        (" | Category: ", category),
        (" | Description: ", description),
        (" | Neighborhood: ", neighborhood),
    ]
    return F.concat(*[piece for label, col in parts for piece in (F.lit(label), F.coalesce(col, F.lit("")))])
