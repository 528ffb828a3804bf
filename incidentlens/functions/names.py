"""Column-name normalisation for raw feed field names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed prefixes several fields with this classification token.
STRIPPED_TOKEN = "nibrs"


def normalize_name(name: str, token: str = STRIPPED_TOKEN) -> str:
    """Lower-case, delete the token, spaces to ``_``, one pass of ``__`` to ``_``, trim ``_``."""
    out = name.lower().replace(token, "").replace(" ", "_").replace("__", "_")
    return out.strip("_")


def normalize_name_column(name: Column, token: str = STRIPPED_TOKEN) -> Column:
    """The same rule as :func:`normalize_name`, as a Spark expression."""
    out = F.replace(F.lower(name), F.lit(token), F.lit(""))
    out = F.replace(out, F.lit(" "), F.lit("_"))
    out = F.replace(out, F.lit("__"), F.lit("_"))
    return F.regexp_replace(out, r"^_+|_+\z", "")


def rename_columns(columns: list[str], token: str = STRIPPED_TOKEN) -> list[str]:
    """Normalised names for a schema, refusing two columns that collapse to one name."""
    renamed = [normalize_name(c, token) for c in columns]
    seen: dict[str, str] = {}
    for old, new in zip(columns, renamed):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    return renamed
