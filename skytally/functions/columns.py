"""Small helpers for building column expressions."""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*cols: ColumnOrName) -> Column:
    """Return true where all the given columns are non-null."""
    return reduce(and_, map(F.isnotnull, cols))


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round `value` down to a multiple of `step`."""
    return F.floor(as_column(value) / step) * step


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` only once even if `func` references it repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap `value` in a single-row generator so the optimizer cannot inline it into downstream filters."""
    return F.explode_outer(F.array(value))
