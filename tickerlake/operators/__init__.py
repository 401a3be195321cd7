"""Reusable DataFrame operators: deduplication, duplicate reports and ranking."""

from tickerlake.operators.dedupe import count_copies, duplicate_rows, keep_first
from tickerlake.operators.ranking import (
    best_per_group,
    null_safe_join,
    position_within,
    top_k,
    top_k_per_group,
)

__all__ = [
    "best_per_group",
    "count_copies",
    "duplicate_rows",
    "keep_first",
    "null_safe_join",
    "position_within",
    "top_k",
    "top_k_per_group",
]
