"""Generator expressions, which produce rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(value: Column) -> Column:
    """Return `value` unchanged, wrapped in a generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression, which doubles
    the cost of parsing. It does not push a filter below a generator whose output it references.
    """
    return F.explode(F.array(value))


def stack_rows(names: Sequence[str], rows: Iterable[Sequence]) -> Column:
    """Expand each input row into multiple rows, each given as a sequence of columns and literals."""
    structs = [
        F.struct(
            *(F.lit(value).alias(name) for name, value in zip(names, row, strict=True))
        )
        for row in rows
    ]
    return F.inline(F.array(*structs))
