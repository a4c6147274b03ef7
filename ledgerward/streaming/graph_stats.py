"""Statistics for the graph of patients and predicted outcomes, per one-second arrival window.

Micro-batch boundaries may not align with windows, so each batch upserts its patient links and then
recomputes every affected window from all links stored for it. The report table has one row per
window regardless of how the stream is batched.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerward.functions.times import to_epoch_seconds, from_epoch_seconds
from ledgerward.ml.evaluation import CLASSES
from ledgerward.ml.training import score
from ledgerward.operators.ranking import top_one
from ledgerward.plans.patient_graph.analyses import (
    is_young_hypertensive,
    smoking_is_known,
)
from ledgerward.session import to_ddl_schema
from ledgerward.streaming.tiered import TieredTable
from ledgerward.workspace import cached

DETAIL_COLUMN_TYPES = {
    "component_sizes": "array<struct<component_size: bigint, n_components: bigint>>",
    "cohort_in_degrees": "array<struct<prediction: int, in_degree: bigint>>",
}
_REPORT_SCHEMA = (
    "batch_start timestamp_ntz, n_records bigint, n_patients bigint, n_isolated bigint, n_cohort bigint, "
    f"n_vertices bigint, n_edges bigint, n_components bigint, top_in_degree bigint, {to_ddl_schema(DETAIL_COLUMN_TYPES)}"
)
_FLAG_COLUMNS = ["in_cohort", *(f"links_{outcome}" for outcome in CLASSES)]
_LINK_SCHEMA = f"second bigint, id bigint, n_records bigint, {to_ddl_schema(dict.fromkeys(_FLAG_COLUMNS, 'boolean'))}"


def get_report_table(folder: str) -> TieredTable:
    """Return the job's `reports` table, which stores the `build_graph_reports` row for each window."""
    return TieredTable(f"{folder}/reports", _REPORT_SCHEMA, _deduplicate_reports)


def report_batch(
    records: DataFrame, batch_id: int, folder: str, model: PipelineModel
) -> None:
    """Score a batch, upsert it into `links`, and recompute the affected windows in `reports`."""
    # Range partitioning by second and id spreads a busy window across tasks, with few windows per file.
    links_table = TieredTable(
        f"{folder}/links", _LINK_SCHEMA, _aggregate_per_patient, order=["second", "id"]
    )
    with cached(build_patient_links(score(model, records.filter("accepted")))) as links:
        min_second, max_second = links.agg(F.min("second"), F.max("second")).first()
        if min_second is None:
            return
        links_table.upsert(links, batch_id)
        links_in_range = links_table.read(records.sparkSession).filter(
            F.col("second").between(min_second, max_second)
        )
        affected_links = links_in_range.join(
            links.select("second").distinct(), "second", "left_semi"
        )
        get_report_table(folder).upsert(build_graph_reports(affected_links), batch_id)


def build_patient_links(scored_df: DataFrame) -> DataFrame:
    """Aggregate the record count, linked outcomes and cohort membership per window and patient."""
    link_conditions = [
        smoking_is_known() & (F.col("prediction") == outcome) for outcome in CLASSES
    ]
    flags = dict(
        zip(_FLAG_COLUMNS, [is_young_hypertensive(), *link_conditions], strict=True)
    )
    arrival_second = to_epoch_seconds(F.col("received_at"))
    return _aggregate_per_patient(
        scored_df.withColumns(
            {"second": arrival_second, "n_records": F.lit(1), **flags}
        )
    )


def build_graph_reports(links: DataFrame) -> DataFrame:
    """Compute each window's totals, `component_sizes` histogram and `cohort_in_degrees`.

    A binary model yields at most two outcome vertices, so connected components can be derived from
    counts: the isolated patients plus one star per outcome. The stars merge if a patient links to both.
    """
    in_cohort, links_0, links_1 = map(F.col, _FLAG_COLUMNS)
    counts_df = links.groupBy("second").agg(
        F.sum("n_records").alias("n_records"),
        F.count("*").alias("n_patients"),
        F.count_if(~links_0 & ~links_1).alias("n_isolated"),
        F.count_if(in_cohort & (links_0 | links_1)).alias("n_cohort"),
        F.bool_or(links_0 & links_1).alias("bridged"),
        F.array(F.count_if(links_0), F.count_if(links_1)).alias("degrees"),
        F.array(F.count_if(in_cohort & links_0), F.count_if(in_cohort & links_1)).alias(
            "in_degrees"
        ),
    )
    n_patients, n_isolated, degrees = map(
        F.col, ["n_patients", "n_isolated", "degrees"]
    )
    star_sizes = F.transform(F.array_remove(degrees, 0), lambda degree: degree + 1)
    component_sizes = F.when(
        F.col("bridged"), F.array(n_patients - n_isolated + 2)
    ).otherwise(star_sizes)

    def build_bin(size: Column, n_components: Column) -> Column:
        return F.struct(
            size.alias("component_size"), n_components.alias("n_components")
        )

    histogram = F.array_prepend(
        F.transform(
            F.array_sort(F.array_distinct(component_sizes)),
            lambda size: build_bin(
                size,
                F.size(F.filter(component_sizes, lambda x: x == size)).cast("bigint"),
            ),
        ),
        build_bin(F.lit(1).cast("bigint"), n_isolated),
    )
    in_degrees = F.transform(
        "in_degrees",
        lambda in_degree, outcome: F.struct(
            outcome.alias("prediction"), in_degree.alias("in_degree")
        ),
    )
    return counts_df.select(
        from_epoch_seconds(F.col("second")).alias("batch_start"),
        "n_records",
        "n_patients",
        "n_isolated",
        "n_cohort",
        (n_patients + F.size(star_sizes)).alias("n_vertices"),
        (degrees[0] + degrees[1]).alias("n_edges"),
        (n_isolated + F.size(component_sizes)).alias("n_components"),
        F.array_max("in_degrees").alias("top_in_degree"),
        F.filter(histogram, lambda entry: entry["n_components"] > 0).alias(
            "component_sizes"
        ),
        F.filter(in_degrees, lambda entry: entry["in_degree"] > 0).alias(
            "cohort_in_degrees"
        ),
    )


def _aggregate_per_patient(links: DataFrame) -> DataFrame:
    flags = [F.bool_or(name).alias(name) for name in _FLAG_COLUMNS]
    return links.groupBy("second", "id").agg(
        F.sum("n_records").alias("n_records"), *flags
    )


def _deduplicate_reports(reports: DataFrame) -> DataFrame:
    return top_one(reports, ["batch_start"], [-F.col("n_records")])
