"""Running several analyses as one study."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerward.session import map_concurrently
from ledgerward.sources.datasets import CATALOG_PREFIX

_MAX_CONCURRENT_JOBS = 6
# The stacked columns by type, in their order.
_COLUMN_PREFIX_BY_TYPE = {
    "string": "text",
    "bigint": "int",
    "double": "float",
    "timestamp_ntz": "time",
}


def run_study(
    spark: SparkSession, jobs: Mapping[Callable, Mapping], source: str, folder: str
) -> DataFrame:
    """Run jobs with their options side by side, each writing to `folder`, and stack their results.

    `analysis` names the job. Its columns fill `text_1`, `int_1`, `float_1`, `time_1` and onward, by
    type and in their order; the others are null.
    """

    def run(job: Callable) -> DataFrame:
        return _to_generic_columns(job(spark, source, folder, **jobs[job])).withColumn(
            "analysis", F.lit(job.__name__)
        )

    results = map_concurrently(spark, run, jobs, _MAX_CONCURRENT_JOBS)
    stacked = reduce(
        lambda upper, lower: upper.unionByName(lower, allowMissingColumns=True), results
    )
    slots = [
        name
        for kind in _COLUMN_PREFIX_BY_TYPE.values()
        for name in stacked.columns
        if name.startswith(kind)
    ]
    return stacked.select("analysis", *slots)


@contextmanager
def as_source(rows: DataFrame) -> Iterator[str]:
    """For a block of code, a `source` from which jobs load these rows."""
    view = f"study_{uuid.uuid4().hex}"
    rows.createTempView(view)
    try:
        yield f"{CATALOG_PREFIX}{view}"
    finally:
        rows.sparkSession.catalog.dropTempView(view)


def _to_generic_columns(result: DataFrame) -> DataFrame:
    used, slots = Counter(), []
    for name, own_type in result.dtypes:
        kind = "bigint" if own_type == "int" else own_type
        used[kind] += 1
        slots.append(
            F.col(name).cast(kind).alias(f"{_COLUMN_PREFIX_BY_TYPE[kind]}_{used[kind]}")
        )
    return result.select(*slots)
