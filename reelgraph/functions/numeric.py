"""Numeric column expressions for ratings, error metrics and factor vectors."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, shiftright, sqrt, when


def is_finite(col_name: str) -> Column:
    """Return a predicate that excludes null, NaN and infinite values. Supports Parquet predicate pushdown."""
    return (col(col_name) > float("-inf")) & (col(col_name) < float("inf"))


def finite_or_null(col_name: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(col_name), col(col_name))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))


def count_unordered_pairs(n: Column) -> Column:
    """Return the number of unordered pairs among `n` elements (n choose 2)."""
    return shiftright(n * (n - 1), 1)


def squared_error(prediction: Column, label_col: str = "rating") -> Column:
    """Return the squared difference between a prediction and its label."""
    error = prediction - col(label_col)
    return error * error


def rmse(prediction: Column, label_col: str = "rating") -> Column:
    """Aggregate the root mean squared error over rows with a prediction. Return null if there are none."""
    return sqrt(avg(squared_error(prediction, label_col)))


def dot(left: Column | str, right: Column | str, length: int) -> Column:
    """Return the dot product of two array columns, unrolled so that Spark can use code generation."""
    left, right = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (left, right)
    )
    return reduce(operator.add, (left[i] * right[i] for i in range(length)))
