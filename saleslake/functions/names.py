"""Column-name normalisation for landed files.

Landed headers drift: names arrive padded, with hyphens or spaces.  A name is
cleaned by stripping surrounding white space and turning every hyphen and
space into an underscore; case is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.  A byte-order mark (U+FEFF) is not white space.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGE_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def clean_column_name(name: str) -> str:
    """Strip white space around a name, then map '-' and ' ' to '_'."""
    return name.strip().replace("-", "_").replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`clean_column_name`.

    Names that clean to the same value are not merged or renamed further; use
    :func:`name_collisions` to find them.
    """
    cleaned = [clean_column_name(c) for c in df.columns]
    return df if cleaned == df.columns else df.toDF(*cleaned)


def name_collisions(names: list[str]) -> dict[str, list[int]]:
    """Cleaned names that more than one position maps to (1-based positions)."""
    seen: dict[str, list[int]] = {}
    for pos, name in enumerate(names, start=1):
        seen.setdefault(clean_column_name(name), []).append(pos)
    return {k: v for k, v in seen.items() if len(v) > 1}


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (not a byte-order mark)."""
    return F.regexp_replace(col, _EDGE_WHITESPACE, "")


def clean_name(col: Column) -> Column:
    """Column version of :func:`clean_column_name` over Unicode white space."""
    return F.translate(strip_whitespace(col), "- ", "__")
