"""Reusable DataFrame operators: keyed dedup, running offsets, set similarity, graphs."""

from tunegrid.operators.dedup import first_by_key
from tunegrid.operators.offsets import running_offsets

__all__ = ["first_by_key", "running_offsets"]
