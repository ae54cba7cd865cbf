"""Exceptions for invalid configuration or input, as opposed to Spark failures."""


class RuleError(ValueError):
    """A rule cannot be evaluated because its check, a column or an argument is unknown or invalid."""


class ReconcileError(ValueError):
    """A collection cannot be reconciled. ``status`` is the outcome shown in the daily report."""

    status = "error"


class NoMappingsError(ReconcileError):
    """The mapping table has no complete row for the collection."""

    status = "no_mappings"


class InvalidMappingsError(ReconcileError):
    """The collection's mappings conflict with each other or with the target table."""

    status = "bad_mappings"


class EmptySourceError(ReconcileError):
    """The export holds no document of the collection, which more likely means a failed export than a clean copy."""

    status = "empty_source"
