"""Column expressions shared by the operators.

All are built-in Spark SQL expressions, so they stay inside whole-stage code
generation; nothing here runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchweave.config import MISSING_TYPE


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pa_id(
    game_date: str = "game_date",
    away: str = "away_team",
    home: str = "home_team",
    game_pk: str = "game_pk",
    at_bat: str = "at_bat_number",
) -> Column:
    """``YYYY-MM-DD_away_home_gamepk_atbat``: the study's text id of a plate appearance."""
    return F.concat_ws(
        "_",
        F.date_format(F.col(game_date), "yyyy-MM-dd"),
        F.col(away),
        F.col(home),
        F.col(game_pk).cast("string"),
        F.col(at_bat).cast("string"),
    )


def extending_flag(description: str = "description", strikes: str = "strikes") -> Column:
    """1 for a pitch fouled off with two strikes (it leaves the count unchanged), else 0.

    Only the exact description ``foul`` counts; a NULL description gives 0.
    """
    return F.when((F.col(description) == "foul") & (F.col(strikes) == 2), F.lit(1)).otherwise(F.lit(0))


def token(pitch_type: str = "pitch_type", flag: str | Column = "extending_pitch") -> Column:
    """``<type>_<flag>``, such as ``FF_1``; a NULL type is written ``NA``."""
    return F.concat(F.coalesce(F.col(pitch_type), F.lit(MISSING_TYPE)), F.lit("_"), col_or(flag).cast("string"))


def token_type(tok: Column) -> Column:
    """The pitch-type part of a token: everything before its last ``_``."""
    return F.regexp_extract(tok, r"^(.*)_[^_]*$", 1)


def is_out(events: str | Column, out_events: Sequence[str]) -> Column:
    """1 when the event is exactly one of ``out_events``; anything else, NULL included, is 0."""
    e = col_or(events)
    return F.when(e.isNotNull() & e.isin(list(out_events)), F.lit(1)).otherwise(F.lit(0))


def in_any_range(date_col: str | Column, ranges: Sequence[tuple]) -> Column:
    """True when the date lies in one of the inclusive ranges; NULL for a NULL date."""
    c = col_or(date_col)
    cond = None
    for lo, hi in ranges:
        part = c.between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
        cond = part if cond is None else (cond | part)
    return cond if cond is not None else F.lit(False)


def seeded_hash(seed: int, salt: str, *key: str | Column) -> Column:
    """A portable 60-bit hash of ``seed:salt:key``: the first 15 hex digits of its MD5.

    The same number comes out of any engine with MD5, so seeded draws repeat across
    runs, partitionings and engines.
    """
    parts = [F.lit(f"{seed}:{salt}")] + [col_or(k).cast("string") for k in key]
    return F.conv(F.substring(F.md5(F.concat_ws(":", *parts)), 1, 15), 16, 10).cast("bigint")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col_or(num).cast("double"), col_or(den).cast("double"))
