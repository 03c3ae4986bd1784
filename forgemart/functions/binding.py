"""Let bindings for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimizer may inline a column expression at every reference, including inside a
    ``transform`` or ``filter`` lambda, where it would be re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
