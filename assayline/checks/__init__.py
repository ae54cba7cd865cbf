"""The catalogue of checks that rules can reference by name."""

from assayline.checks import across_rows, distribution, single_row, structure
from assayline.checks.registry import CATALOGUE, Check, check

__all__ = [
    "CATALOGUE",
    "Check",
    "across_rows",
    "check",
    "distribution",
    "single_row",
    "structure",
]
