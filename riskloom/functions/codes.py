"""Decoding of documented category codes and their ordinal ranks."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom import config


def decode_code(col: Column | str, attribute: str,
                levels: dict[str, dict[int, str]] | None = None) -> Column:
    """Level name of a documented code; NULL for any other code or NULL."""
    levels = config.CODE_LEVELS if levels is None else levels
    c = F.col(col) if isinstance(col, str) else col
    mapping = F.create_map(*chain.from_iterable(
        (F.lit(code), F.lit(name)) for code, name in sorted(levels[attribute].items())
    ))
    return F.try_element_at(mapping, c.try_cast("int"))


def level_rank(col: Column | str, attribute: str,
               order: dict[str, tuple[str, ...]] | None = None) -> Column:
    """1-based rank of a decoded level in the documented order; NULL if absent."""
    order = config.LEVEL_ORDER if order is None else order
    c = F.col(col) if isinstance(col, str) else col
    pos = F.array_position(F.array(*[F.lit(v) for v in order[attribute]]), c)
    return F.when(pos > 0, pos.cast("int"))
