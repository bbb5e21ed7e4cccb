"""Facility location jobs for public services."""

from pyspark.sql import DataFrame, SparkSession

from gridshare.operators.access import PAIR, attach_destinations, attach_origins
from gridshare.operators.coverage import greedy_cover
from gridshare.plans.study import Study


def choose_service_sites(
    spark: SparkSession, data_dir: str, study_dir: str | None = None, sites: int = 20
) -> DataFrame:
    """Select hexes by greedy maximum coverage of no-car households via transit, before and after the upgrade.

    Each step selects the hex reachable by the most uncovered households, breaking ties by lowest id. Selection stops
    early when no hex adds coverage. A hex covers its own households only if the matrix includes that intrazonal trip.
    """
    study = Study(spark, data_dir, study_dir)
    cells = study.hexes("hh_no_car_total AS demand")
    od_pairs = study.inputs.matrices(["transit", "upgrade"]).select(*PAIR).distinct()
    coverage = attach_origins(
        attach_destinations(od_pairs, cells, how="left_semi"), cells, ["demand"]
    )
    selected = greedy_cover(
        coverage.selectExpr("scenario", "to_id AS site", "from_id AS client", "demand"),
        sites,
    )
    return selected.selectExpr(
        "scenario",
        "position",
        "site AS grid_id",
        "gain AS households_gained",
        "total AS households_served",
    )
