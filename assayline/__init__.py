"""Data quality on Spark: validate tables against stored rules, reconcile documents with tables, and raise alerts."""

from assayline.checks import CATALOGUE, Check
from assayline.errors import ReconcileError, RuleError
from assayline.operators.evaluate import evaluate
from assayline.plans.alerting import raise_alerts, run_day
from assayline.plans.reconciliation import Reconciler
from assayline.plans.setup import init_tables
from assayline.plans.validation import validate_groups, validate_table
from assayline.session import build_session
from assayline.sources.logs import Log

__all__ = [
    "CATALOGUE",
    "Check",
    "Log",
    "ReconcileError",
    "Reconciler",
    "RuleError",
    "build_session",
    "evaluate",
    "init_tables",
    "raise_alerts",
    "run_day",
    "validate_groups",
    "validate_table",
]
