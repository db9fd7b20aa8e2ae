"""Relational building blocks shared by the analyses."""

from quarry.operators.counting import count_by_key, distinct_count_by_group
from quarry.operators.graph import components_via_keys
from quarry.operators.heavy_hitters import frequent_items
from quarry.operators.joins import bounded_broadcast, join_dimension, without_match
from quarry.operators.ranking import rank_at_most, top_k

__all__ = [
    "bounded_broadcast",
    "components_via_keys",
    "count_by_key",
    "distinct_count_by_group",
    "frequent_items",
    "join_dimension",
    "rank_at_most",
    "top_k",
    "without_match",
]
