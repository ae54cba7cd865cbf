"""Check registration and lookup by name."""

import inspect
from collections.abc import Callable

from assayline.checks.fields import CheckedTable
from assayline.checks.measures import Measure
from assayline.errors import RuleError

CATALOGUE: dict[str, Callable[..., Measure]] = {}


def check(builder: Callable[..., Measure]) -> Callable[..., Measure]:
    """Register a check under its function name. ``builder`` takes the table followed by the rule's arguments."""
    CATALOGUE[builder.__name__] = builder
    return builder


class Check:
    """A check's name and arguments, such as ``Check("expect_column_values_to_be_between", "amount", 0, 1000)``."""

    def __init__(self, name: str | None, *arguments, **options):
        self.name = name
        self.arguments = arguments
        self.options = options

    def __repr__(self) -> str:
        options = [f"{name}={value!r}" for name, value in self.options.items()]
        return f"Check({', '.join([repr(self.name), *map(repr, self.arguments), *options])})"

    def kwargs(self) -> dict:
        """Return the supplied arguments keyed by parameter name, as recorded in the run log."""
        if self.name not in CATALOGUE:
            raise RuleError(f"unknown check {self.name!r}")
        try:
            bound = inspect.signature(CATALOGUE[self.name]).bind(
                None, *self.arguments, **self.options
            )
        except TypeError as error:
            raise RuleError(str(error)) from error
        return dict(list(bound.arguments.items())[1:])

    def bind(self, table: CheckedTable) -> Measure:
        """Build the measure for ``table``. Raise ``RuleError`` if the check cannot be applied to it."""
        kwargs = self.kwargs()
        return CATALOGUE[self.name](table, **kwargs)
