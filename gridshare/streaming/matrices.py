"""Streaming jobs for the travel matrices produced by the routing engine."""

from pyspark.sql import DataFrame, SparkSession

from gridshare.operators.access import ORIGIN, PAIR, compute_cumulative_access
from gridshare.operators.groups import summarize, sum_exprs
from gridshare.plans.study import Study
from gridshare.settings import ACCESS_MEASURES, SCENARIOS
from gridshare.sources.files import output_folder
from gridshare.sources.inputs import Inputs, load_od_matrices
from gridshare.sources.keyed_table import KeyedTable
from gridshare.sources.tables import Scratch, read_or_build
from gridshare.streaming.runner import (
    FILES_PER_BATCH,
    collapse_duplicates,
    run_available,
)


def stream_job_access(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each origin's reachable job totals in ``job_access`` as matrix rows arrive.

    Job counts per hex are snapshotted on the first run. Totals are kept in the table rather than in streaming state,
    so the join runs as a batch query, where skewed keys can be split. Each row records the last batch id applied to
    it, which makes batch replays idempotent.
    """
    study = Study(spark, data_dir, study_dir)
    output = output_folder(spark, output_dir)
    job_cols = ["grid_id", *ACCESS_MEASURES.values()]
    hex_jobs = read_or_build(
        spark,
        f"{output}/job_access_hexes",
        lambda: study.hex_totals().select(*job_cols),
    )
    table = KeyedTable(spark, f"{output}/job_access", ORIGIN)

    def add_to_totals(batch: DataFrame, batch_id: int, scratch: Scratch) -> DataFrame:
        deltas = compute_cumulative_access(batch, hex_jobs).selectExpr(
            "*", f"{batch_id}L AS last_batch"
        )
        if not table.exists():
            return deltas
        deltas = scratch.store(deltas)
        agg_exprs = sum_exprs(["row_count", *ACCESS_MEASURES]) | {
            "last_batch": "max(last_batch)"
        }
        is_new = {"is_new": f"count_if(last_batch = {batch_id}) = 1"}
        return (
            summarize(
                deltas.unionByName(table.read(deltas)), ORIGIN, agg_exprs | is_new
            )
            .filter("is_new")
            .drop("is_new")
        )

    return run_available(
        _read_matrix_stream(study.inputs, files_per_batch), table, add_to_totals
    ).drop("last_batch")


def stream_matrix_reach(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count distinct destinations, those within 15 minutes, and duplicate rows per origin in ``matrix_reach``.

    State holds one small entry per OD pair rather than a list per origin. It never expires, since duplicates may
    arrive at any time.
    """
    od_pairs = _read_matrix_stream(Inputs(spark, data_dir), files_per_batch)
    od_pairs = collapse_duplicates(
        od_pairs.selectExpr(
            *PAIR, "coalesce(travel_time BETWEEN 0 AND 15, false) AS near"
        )
    )
    category_expr = "explode(if(near, array('any', 'near'), array('any'))) AS first_of"
    distinct_pairs = od_pairs.selectExpr(*PAIR, category_expr).dropDuplicates()
    agg_exprs = {
        "destination_count": "count_if(first_of = 'any')",
        "within_15_minutes": "count_if(first_of = 'near')",
        "repeated_rows": "sum(copies) - count_if(first_of = 'any')",
    }
    reach = summarize(
        distinct_pairs.unionByName(od_pairs, allowMissingColumns=True),
        ORIGIN,
        agg_exprs,
    )
    return run_available(
        reach,
        KeyedTable(spark, f"{output_folder(spark, output_dir)}/matrix_reach", ORIGIN),
    )


def _read_matrix_stream(inputs: Inputs, files_per_batch: int) -> DataFrame:
    return load_od_matrices(
        {name: inputs.stream(f"matrix_{name}", files_per_batch) for name in SCENARIOS}
    )
