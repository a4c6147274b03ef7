"""Categorical encoding and binning: code mappings, labelled bands and equal-width buckets."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Return the value of the first case whose condition is true, or null if none is."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first))


def encode(category: Column, codes: Mapping) -> Column:
    """Map a category to its code. Strings must match exactly, and unmapped values return null."""
    return first_match((category == key, code) for key, code in codes.items())


@dataclass(frozen=True)
class Bands:
    """Labelled numeric ranges.

    `up_to` maps each label to its inclusive upper bound, in ascending order. A value greater than
    the last bound, or less than or equal to `above`, belongs to no band.
    """

    up_to: Mapping[str | int, float]
    above: float | None = None

    @property
    def labels(self) -> list:
        return list(self.up_to)

    def label(self, number: Column) -> Column:
        """Return the label of the band containing `number`, or null if it is out of range."""
        below_range = [] if self.above is None else [(number <= self.above, None)]
        return first_match(
            below_range
            + [(number <= bound, label) for label, bound in self.up_to.items()]
        )


def bucket_start(value: Column, width: Column | int) -> Column:
    """Round an integer down to the nearest multiple of `width`."""
    return value - F.pmod(value, F.lit(width))
