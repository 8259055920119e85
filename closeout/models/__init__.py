"""Statistical models for decisions that rules do not cover. They use the same calling convention as the reports."""

from closeout.models.finalized_pattern import learn_finalized_pattern
from closeout.models.remainder_arrival import (
    predict_remainder_arrival,
    score_open_remainders,
)
from closeout.models.unusual_lines import discover_unusual_line_states

__all__ = [
    "discover_unusual_line_states",
    "learn_finalized_pattern",
    "predict_remainder_arrival",
    "score_open_remainders",
]
