"""Let bindings for reusing an intermediate value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark would otherwise re-evaluate it for each reference inside a lambda.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]
