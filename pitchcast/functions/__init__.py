"""Column-level helpers shared by batch and streaming plans."""

from pitchcast.functions.coercion import (
    blank_to_null, decimal_comma, guarded_float, guarded_int, iso_timestamp,
    utc_iso_text)
from pitchcast.functions.rates import (
    ASSISTS, GOALS, SEASON_MATCHES, TARGETS, Target, per_match_rate,
    season_projection)

__all__ = [
    "blank_to_null", "decimal_comma", "guarded_float", "guarded_int",
    "iso_timestamp", "utc_iso_text", "ASSISTS", "GOALS", "SEASON_MATCHES",
    "TARGETS", "Target", "per_match_rate", "season_projection",
]
