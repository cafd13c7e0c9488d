"""Column expressions: lenient casts, text normalisation, scoring and time parsing."""

from engagekit.functions.text import (
    is_lenient_int, lenient_int, normalize_text, repair_post_id, is_blank,
)
from engagekit.functions.scoring import (
    SCORE_WEIGHTS, TIER_BOUNDS, engagement_score, creator_size,
)
from engagekit.functions.times import (
    parse_event_time, event_time_format, parse_join_date, epoch_micros_of_wall_clock,
    hour_start, week_start,
)

__all__ = [
    "is_lenient_int", "lenient_int", "normalize_text", "repair_post_id", "is_blank",
    "SCORE_WEIGHTS", "TIER_BOUNDS", "engagement_score", "creator_size",
    "parse_event_time", "event_time_format", "parse_join_date", "epoch_micros_of_wall_clock",
    "hour_start", "week_start",
]
