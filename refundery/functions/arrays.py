"""Expressions that build small per-row arrays from columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_findings(
    label_name: str, value_name: str, **checks: tuple[Column, Column]
) -> Column:
    """Return an array of `(label, value)` structs, one per `label=(condition, value)` whose condition is true."""
    candidates = (
        F.when(
            condition, F.struct(F.lit(label).alias(label_name), value.alias(value_name))
        )
        for label, (condition, value) in checks.items()
    )
    return F.array_compact(F.array(*candidates))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it for each array element."""
    return F.transform(F.array(value), func)[0]
