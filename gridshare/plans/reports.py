"""Building-level reports, generated as a batch from the stored tables of a completed run."""

from pyspark.sql import DataFrame, SparkSession

from gridshare.operators.groups import summarize
from gridshare.plans.apportionment import (
    compute_land_use_totals,
    compute_median_incomes,
    allocate_whole_persons,
)
from gridshare.plans.audits import (
    compute_building_household_losses,
    compute_lost_counts,
)
from gridshare.plans.equity import compute_zone_access
from gridshare.plans.full_run import STUDY_TABLES, store_study
from gridshare.plans.study import Study
from gridshare.session import sparing_disk
from gridshare.sources.files import output_folder
from gridshare.sources.tables import union_with_label, write_table


def report_from_stored_study(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write six building-level reports to ``reports/<name>``, and return a row count and control total for each.

    With ``study_dir``, only the survey and grid are required in ``data_dir``. Without it, the full study is first run
    from ``data_dir`` and written to the output folder.
    """
    output = output_folder(spark, output_dir)
    study_dir = study_dir or store_study(Study(spark, data_dir), output).folder
    return write_reports(Study(spark, data_dir, study_dir), f"{output}/reports")


def write_reports(study: Study, folder: str) -> DataFrame:
    """Write a stored study's reports, overwriting existing ones. Footprint tags and weights are not recomputed.

    Fails before writing anything if a study table is missing, partially written or stale. The grid lookup of building
    points runs once and is shared by all reports that need it.
    """
    stored_tables = {name: study.stored(name) for name in STUDY_TABLES}
    study.inputs.check(["survey_groups", "hex_grid"])
    with sparing_disk(study.spark):
        reports = {
            "totals_by_land_use": (compute_land_use_totals(study), "pop_total"),
            "trace_lost_counts": (compute_lost_counts(study), "pop_change"),
            "audit_building_households": (
                compute_building_household_losses(study),
                "households_lost",
            ),
            "whole_person_allocation": (allocate_whole_persons(study), "persons"),
            "zone_access_summary": (
                compute_zone_access(study, stored_tables["transit_analysis"]),
                "population",
            ),
            "hex_median_income": (
                compute_median_incomes(study),
                "households_with_income",
            ),
        }
        summaries = {}
        for name, (report, total_column) in reports.items():
            aggs = {
                "row_count": "count(*)",
                "total": f"coalesce(sum(double({total_column})), 0D)",
            }
            summaries[name] = summarize(
                write_table(report, f"{folder}/{name}"), [], aggs
            )
    return union_with_label(summaries, "report")
