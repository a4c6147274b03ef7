"""Run SQL queries against named DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_statements(
    spark: SparkSession, statements: Mapping[str, str], tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Run named queries in order. Each may reference the tables and earlier results by name.

    The results stay lazy, so Spark optimizes a chain of statements as one plan. Names are bound as
    common table expressions (CTEs), which shadow session views of the same name without replacing them.
    """
    for name in (*tables, *statements):
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a valid name for a table")
    if not tables:
        raise ValueError("name at least one table")
    ctes = [f"`{name}` AS (SELECT * FROM {{table_{name}}})" for name in tables]
    table_args = {f"table_{name}": df for name, df in tables.items()}
    results = {}
    for name, statement in statements.items():
        query = statement.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
        results[name] = spark.sql(f"WITH {', '.join(ctes)} ({query}\n)", **table_args)
        ctes.append(f"`{name}` AS ({query}\n)")
    return results
