"""Helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import lru_cache, reduce, wraps
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Built = TypeVar("Built")


def quote(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Return the top-level column ``name``, treating dots as literal characters rather than struct field access."""
    return F.col(quote(name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise recomputes it in each branch that uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown, which would evaluate it a second time."""
    return F.explode(F.array(value))


def with_staged_columns(df: DataFrame, steps: Iterable[dict[str, Column]]) -> DataFrame:
    """Add each step's columns in order, so that later steps can reference columns from earlier ones."""
    return reduce(lambda acc, step: acc.withColumns(step), steps, df)


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize the expressions returned by ``build``, keyed by Spark application and hashable arguments.

    Building a large expression takes thousands of JVM calls, which a job would otherwise repeat per table or batch.
    """
    cached_build = lru_cache(maxsize=64)(lambda spark_context, *args: build(*args))
    return wraps(build)(
        lambda *args: cached_build(SparkSession.active().sparkContext, *args)
    )


def any_of(conditions: Iterable[Column]) -> Column:
    return _tree_reduce(list(conditions) or [F.lit(False)], operator.or_)


def all_of(conditions: Iterable[Column]) -> Column:
    return _tree_reduce(list(conditions) or [F.lit(True)], operator.and_)


def _tree_reduce(
    terms: list[Column], combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce ``terms`` as a balanced tree. A chain of thousands of terms would be too deep for Spark's analyzer."""
    mid = len(terms) // 2
    return (
        combine(_tree_reduce(terms[:mid], combine), _tree_reduce(terms[mid:], combine))
        if mid
        else terms[0]
    )


def sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is zero."""
    return F.try_divide(numerator * 100.0, denominator)


def finite_or_null(number: Column) -> Column:
    """Cast ``number`` to a double, returning null if it is NaN or infinite."""
    double = number.cast("double")
    return F.when(F.abs(double) < float("inf"), double)


def kl_divergence(counts: Column, weights: Column) -> Column:
    """Compute the Kullback-Leibler divergence of an array of counts from an array of expected weights.

    Returns null if the total count is zero, or if the divergence is infinite because a zero-weight bin is non-empty.
    """

    def divergence(total: Column) -> Column:
        def term(count: Column, weight: Column) -> Column:
            return F.when(count == 0, 0.0).otherwise(
                count / total * F.ln(F.try_divide(count / total, weight))
            )

        return F.when(total > 0, array_sum(F.zip_with(counts, weights, term)))

    return let(array_sum(counts), divergence)


def array_sum(numbers: Column) -> Column:
    """Sum an array as a double, returning null if any element is null."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)
