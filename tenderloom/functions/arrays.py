"""Array helpers that evaluate their input once, since Spark does not eliminate common subexpressions in lambdas."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal. Unlike ``lit``, this passes all values to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the value if it satisfies ``predicate``, otherwise null."""
    return F.get(F.filter(F.array(value), predicate), 0)


def null_if_empty(array: Column) -> Column:
    """Replace an empty array with null."""
    return null_unless(array, lambda elements: F.size(elements) > 0)


def l2_norm(vector: Column) -> Column:
    """Return the Euclidean norm of an array of doubles, or null if any element is null."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def split_into_runs(array: Column, key: Callable[[Column], Column]) -> Column:
    """Split an array into runs of consecutive elements with the same non-null ``key``."""

    def build_runs(items: Column) -> Column:
        def index_if_run_start(item: Column, index: Column) -> Column:
            return F.when(~key(item).eqNullSafe(key(F.get(items, index - 1))), index)

        def slice_runs(starts: Column) -> Column:
            return F.transform(
                starts,
                lambda start, i: F.slice(
                    items,
                    start + 1,
                    F.coalesce(F.get(starts, i + 1), F.size(items)) - start,
                ),
            )

        return bind_once(
            F.array_compact(F.transform(items, index_if_run_start)), slice_runs
        )

    return bind_once(array, build_runs)
