"""Jobs that analyse equity in job access and the upgrade's impact. Hexes with no reachable jobs have access 0."""

from pyspark.sql import DataFrame, SparkSession

from gridshare.operators.access import attach_origins, complete_scenarios
from gridshare.operators.groups import attach_totals, summarize, sum_exprs
from gridshare.operators.ordering import running_totals
from gridshare.operators.spatial import zonal_sum
from gridshare.operators.zones import roll_up
from gridshare.plans.study import Study
from gridshare.settings import (
    COUNTY,
    DEFAULT_SETTINGS,
    SCENARIO_PREFIXES,
    SCENARIOS,
    TRACT,
    StudySettings,
)

# Maps each population group to the SQL expression for its size in a hex.
POPULATION_GROUPS = {
    "all": "pop_total",
    "white_alone": "pop_white_alone_total",
    "non_white": "pop_total - pop_white_alone_total",
    "no_car_households": "hh_no_car_total",
    "workers": "workers_16_plus_total",
    "transit_commuters": "took_transit_total",
    "bachelors_plus": "bachelors_plus_total",
}

# Access differences of up to this many jobs are treated as rounding error.
NO_CHANGE_TOLERANCE = "0.001D"


def access_by_population_group(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    matrix_dir: str | None = None,
) -> DataFrame:
    """Compute each population group's mean access and the shares that gain or lose access with the upgrade."""
    study = Study(spark, data_dir, study_dir, matrix_dir=matrix_dir)
    hexes = study.job_access(
        [f"array({', '.join(POPULATION_GROUPS.values())}) AS sizes"]
    )
    members = hexes.selectExpr("*", "posexplode(sizes) AS (id, members)")
    metric_exprs = {
        f"{scenario}_mean": f"{scenario}_jobs" for scenario in SCENARIOS
    } | {
        "share_gaining": f"int(upgrade_jobs - transit_jobs > {NO_CHANGE_TOLERANCE})",
        "share_losing": f"int(transit_jobs - upgrade_jobs > {NO_CHANGE_TOLERANCE})",
    }
    mean_aggs = {
        name: _weighted_mean_sql(expr, "members") for name, expr in metric_exprs.items()
    }
    group_names_sql = ", ".join(f"'{name}'" for name in POPULATION_GROUPS)
    groups = spark.sql(
        f"SELECT posexplode(array({group_names_sql})) AS (id, population_group)"
    )
    group_stats = summarize(members, ["id"], {"group_size": "sum(members)"} | mean_aggs)
    return groups.join(group_stats, "id", "left").drop("id").fillna(0, ["group_size"])


def access_by_income_fifth(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    matrix_dir: str | None = None,
) -> DataFrame:
    """Compute mean access by population-weighted quintile of hex per capita income, where 1 is the lowest."""
    study = Study(spark, data_dir, study_dir, matrix_dir=matrix_dir)
    hexes = study.job_access(["pop_total", "income_total", "per_capita_income"])
    hexes_with_income = hexes.filter("pop_total > 0 AND income_total > 0")
    ranked = running_totals(
        hexes_with_income, [], ["round(per_capita_income, 4)", "grid_id"], "pop_total"
    )
    quintile_expr = (
        "int(least(floor(5 * ((weight_before + pop_total / 2) / weight_total)) + 1, 5))"
    )
    demographic_aggs = {
        "hex_count": "count(*)",
        "population": "sum(pop_total)",
        "per_capita_income": "sum(income_total) / sum(pop_total)",
    }
    mean_aggs = {
        f"{scenario}_mean": _weighted_mean_sql(f"{scenario}_jobs", "pop_total")
        for scenario in SCENARIOS
    }
    return summarize(
        ranked, [f"{quintile_expr} AS fifth"], demographic_aggs | mean_aggs
    )


def access_inequality(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    matrix_dir: str | None = None,
) -> DataFrame:
    """Compute the population-weighted mean, percentiles and Gini coefficient of access for each scenario.

    The Gini coefficient uses running totals over the sorted values to avoid a pairwise comparison of hexes.
    """
    study = Study(spark, data_dir, study_dir, matrix_dir=matrix_dir)
    hexes = study.job_access(["pop_total"]).filter("pop_total > 0")
    stack_args = ", ".join(f"'{scenario}', {scenario}_jobs" for scenario in SCENARIOS)
    unpivoted = hexes.selectExpr(
        f"stack({len(SCENARIOS)}, {stack_args}) AS (scenario, access)",
        "pop_total AS people",
    )
    distribution = summarize(unpivoted, ["scenario", "access"], sum_exprs(["people"]))
    ranked = running_totals(distribution, ["scenario"], ["access"], "people")
    percentile_aggs = {
        f"p{percent}": f"min(access) FILTER (WHERE (weight_before + people) / weight_total >= {percent / 100 - 1e-12}D)"
        for percent in (10, 50, 90)
    }
    gini_expr = _weighted_mean_sql(
        "(2 * weight_before + people) / weight_total - 1", "people * access"
    )
    aggs = (
        {"mean_access": _weighted_mean_sql("access", "people")}
        | percentile_aggs
        | {"gini": gini_expr}
    )
    return complete_scenarios(summarize(ranked, ["scenario"], aggs))


def top_upgrade_gains(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    count: int = 100,
    matrix_dir: str | None = None,
) -> DataFrame:
    """Return the top ``count`` hexes ranked by upgrade gain: population times additional reachable jobs."""
    study = Study(spark, data_dir, study_dir, matrix_dir=matrix_dir)
    hexes = study.job_access(["pop_total"])
    gains = hexes.filter(
        f"pop_total > 0 AND access_improvement > {NO_CHANGE_TOLERANCE}"
    ).selectExpr(
        "-round(pop_total * access_improvement, 4) AS sort_key",
        "grid_id",
        "pop_total",
        "access_improvement",
        "pop_total * access_improvement AS person_jobs",
    )
    top = (
        gains.orderBy("sort_key", "grid_id")
        .limit(count)
        .selectExpr("sort_array(collect_list(struct(*))) AS top")
    )
    return (
        top.selectExpr("posexplode(top)")
        .selectExpr("pos + 1 AS position", "col.*")
        .drop("sort_key")
    )


def upgrade_gain_by_destination(
    spark: SparkSession, data_dir: str, study_dir: str | None = None
) -> DataFrame:
    """For each destination hex with jobs, count the residents who gain or lose access to it with the upgrade.

    ``person_jobs`` is the hex's jobs times its net gain of residents. Origin-destination pairs are deduplicated.
    """
    study = Study(spark, data_dir, study_dir)
    cells = study.hexes("pop_total", "jobs_total")
    reach_aggs = {
        scenario: f"bool_or(scenario = '{scenario}')"
        for scenario in ("transit", "upgrade")
    }
    changed = summarize(
        study.inputs.matrices(reach_aggs), ["from_id", "to_id"], reach_aggs
    ).filter("transit != upgrade")
    residents = attach_origins(changed, cells, ["pop_total"]).selectExpr(
        "to_id AS grid_id",
        "if(upgrade, pop_total, 0D) AS residents_gained",
        "if(transit, pop_total, 0D) AS residents_lost",
    )
    destinations = zonal_sum(
        residents,
        cells.filter("jobs_total > 0").drop("pop_total"),
        residents.columns[1:],
    )
    return destinations.selectExpr(
        "*", "jobs_total * (residents_gained - residents_lost) AS person_jobs"
    )


def transit_deserts(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    matrix_dir: str | None = None,
) -> DataFrame:
    """Return hexes above the regional no-car household rate, flagging those with under half of car access by transit."""
    columns = ["hh_no_car_total", "hh_no_car_pct"]
    study = Study(spark, data_dir, study_dir, matrix_dir=matrix_dir)
    hexes = study.job_access([*columns, "households_total"])
    regional_rate = summarize(
        hexes,
        [],
        {"regional_pct": "try_divide(sum(hh_no_car_total), sum(households_total))"},
    )
    return (
        attach_totals(hexes, regional_rate)
        .filter("hh_no_car_pct > regional_pct")
        .selectExpr(
            "grid_id",
            *columns,
            *(f"{scenario}_jobs" for scenario in SCENARIOS),
            f"car_jobs / 2 - transit_jobs > {NO_CHANGE_TOLERANCE} AS desert",
            f"car_jobs / 2 - upgrade_jobs > {NO_CHANGE_TOLERANCE} AS desert_after_upgrade",
        )
    )


def zone_access_summary(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Roll up hex access to population-weighted means by tract and county, for reporting on familiar geographies."""
    study = Study(spark, data_dir, study_dir, settings)
    return compute_zone_access(study, study.job_access())


def compute_zone_access(study: Study, access: DataFrame) -> DataFrame:
    """Compute ``zone_access_summary`` from a per-hex table with a prefixed access column for each scenario."""
    residents = study.hex_shares.filter("pop_total > 0").withColumnRenamed(
        "pop_total", "population"
    )
    weighted_exprs = (
        f"population * coalesce({prefix}jobs_access_total, 0D) AS {scenario}"
        for scenario, prefix in SCENARIO_PREFIXES.items()
    )
    person_jobs = residents.join(access, "grid_id").selectExpr(
        "census_block_geoid", "population", *weighted_exprs
    )
    zones = roll_up(
        person_jobs,
        "census_block_geoid",
        {"tract": TRACT, "county": COUNTY},
        ["population", *SCENARIOS],
    )
    mean_exprs = (
        f"{scenario} / population AS {scenario}_mean" for scenario in SCENARIOS
    )
    return zones.selectExpr("level", "zone_id", "population", *mean_exprs)


def _weighted_mean_sql(value: str, weight: str) -> str:
    return f"try_divide(sum({weight} * ({value})), sum({weight}))"
