"""Business tag lists: splitting the free-form string and rendering it for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_SEPARATOR = ", "
MISSING_TAGS = "nan"


def split_tags(categories: Column | str) -> Column:
    """Split on the exact separator comma-space, keeping order, case and empty pieces.

    A null string gives the one-element list ``["nan"]``, as a missing value
    reads when a table is loaded into a data-frame library.
    """
    col = F.col(categories) if isinstance(categories, str) else categories
    return F.split(F.coalesce(col, F.lit(MISSING_TAGS)), TAG_SEPARATOR, -1)


def _escape(tag: Column, quote: str | None) -> Column:
    out = F.replace(tag, F.lit("\\"), F.lit("\\\\"))
    if quote is not None:
        out = F.replace(out, F.lit(quote), F.lit("\\" + quote))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    out = F.replace(out, F.lit("\r"), F.lit("\\r"))
    return F.replace(out, F.lit("\t"), F.lit("\\t"))


def render_tag(tag: Column) -> Column:
    """Quote one tag as a Python string literal: single quotes, or double when it holds only single ones."""
    use_double = F.contains(tag, F.lit("'")) & ~F.contains(tag, F.lit('"'))
    return F.when(use_double, F.concat(F.lit('"'), _escape(tag, None), F.lit('"'))).otherwise(
        F.concat(F.lit("'"), _escape(tag, "'"), F.lit("'"))
    )


def render_tags(tags: Column | str) -> Column:
    """Render a tag list as Python prints it, e.g. ``['Food', "Men's Wear"]``."""
    col = F.col(tags) if isinstance(tags, str) else tags
    return F.concat(F.lit("["), F.array_join(F.transform(col, render_tag), ", "), F.lit("]"))
