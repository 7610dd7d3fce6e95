"""Let-bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once, even if it is used inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]
