"""Transit planning jobs: timetable routing and screening of candidate links."""

from pyspark.sql import DataFrame, SparkSession

from gridshare.functions.shapes import BBOX_CENTRE, IS_NON_EMPTY
from gridshare.operators.access import get_fastest_pairs
from gridshare.operators.groups import alias_exprs
from gridshare.operators.new_links import score_new_links
from gridshare.operators.timetable import TravelRules, compute_median_travel_times
from gridshare.plans.matrices import chained_transit_reach
from gridshare.plans.study import Study
from gridshare.settings import MATRIX_CUTOFF_MINUTES
from gridshare.sources.files import output_folder
from gridshare.sources.inputs import Inputs
from gridshare.sources.tables import read_committed_table, write_table

# Lattice timetable parameters: headway in minutes on the lines of constant x and constant y, and vehicle speed.
LINE_INTERVALS = {"x": 30, "y": 21}
VEHICLE_METRES_PER_MINUTE = 200


def route_transit_timetable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timetable_dir: str | None = None,
    first_start: int = 420,
    window_minutes: int = 180,
    max_minutes: int = MATRIX_CUTOFF_MINUTES,
) -> DataFrame:
    """Find median travel times by timetable between stops, as ``matrix_timetable.parquet``, shaped like the others.

    ``timetable_dir`` holds the tables ``stops`` (``stop_id``, ``x``, ``y``) and ``calls`` (``trip_id``, ``stop_id``,
    ``minute`` of the day). Without it, a lattice of straight lines through the middles of the hexes is written to
    ``timetable`` and routed, as a yardstick for what even coverage would give.
    """
    rules = TravelRules(first_start, window_minutes, max_minutes)
    output_path = output_folder(spark, output_dir)
    if not timetable_dir:
        timetable_dir, grid = f"{output_path}/timetable", Inputs(spark, data_dir).table(
            "hex_grid"
        ).filter(IS_NON_EMPTY)
        stops = write_table(
            grid.selectExpr("grid_id AS stop_id", *alias_exprs(BBOX_CENTRE)),
            f"{timetable_dir}/stops",
        )
        write_table(build_lattice_stop_times(stops, rules), f"{timetable_dir}/calls")
    stops, stop_times = (
        read_committed_table(spark, f"{timetable_dir}/{name}")
        for name in ("stops", "calls")
    )
    return write_table(
        compute_median_travel_times(stops, stop_times, rules),
        Inputs(spark, output_path).path("matrix_timetable"),
    )


def screen_new_transit_links(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    max_minutes: int = 60,
    change_minutes: int = 5,
) -> DataFrame:
    """Score each candidate direct transit link, assuming car travel times, by the new journeys it would enable.

    Each link is evaluated independently, as an extra leg of ``chained_transit_reach``. Already reachable pairs that
    only get faster are not counted.
    """
    study = Study(spark, data_dir, study_dir)
    candidate_links = get_fastest_pairs(
        study.inputs.matrices(["car"]).filter("from_id != to_id")
    )
    journeys = chained_transit_reach(spark, data_dir, max_minutes, change_minutes)
    cells = study.hexes("pop_total", "jobs_total", *alias_exprs(BBOX_CENTRE))
    scored_links = score_new_links(
        candidate_links, journeys, cells, max_minutes, change_minutes
    )
    return scored_links.withColumnRenamed("minutes", "link_minutes")


def build_lattice_stop_times(stops: DataFrame, rules: TravelRules) -> DataFrame:
    """Generate stop times in both directions along every row and column of stops, within the rules' time window.

    Trips are scheduled to pass coordinate 0 of their travel axis at each multiple of the line's headway.
    """
    stack_args = ", ".join(
        f"'{axis}=' || ({axis} + 0D) || '{sign}', {headway}, {sign}floor({travel_axis} / {VEHICLE_METRES_PER_MINUTE})"
        for (axis, headway), travel_axis in zip(LINE_INTERVALS.items(), "yx")
        for sign in "+-"
    )
    line_stops = stops.selectExpr(
        "stop_id", f"stack(4, {stack_args}) AS (line, every, offset)"
    )
    start_expr = f"{rules.first_start} - pmod({rules.first_start} - offset, every)"
    departures = line_stops.selectExpr(
        "*",
        f"explode(sequence({start_expr}, {rules.last_minute}L, bigint(every))) AS minute",
    )
    stop_times = departures.selectExpr(
        "line || '@' || (minute - offset) AS trip_id", "stop_id", "int(minute)"
    )
    return stop_times.filter(f"minute >= {rules.first_start}")
