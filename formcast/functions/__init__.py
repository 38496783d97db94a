"""Column expressions: all built-in Spark functions, so they stay inside code generation."""

from formcast.functions.percent import round_probability, truncated_percent, zone
from formcast.functions.time import parse_game_time, week_end, week_label

__all__ = [
    "parse_game_time", "week_end", "week_label",
    "truncated_percent", "zone", "round_probability",
]
