"""Jobs that fit models to validate the study's assumptions, impute missing values and project impacts."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.operators.apportion import add_land_use_category, build_footprint_sites
from gridshare.operators.groups import alias_exprs, with_group_aggregates, summarize
from gridshare.operators.regression import (
    compute_gram_matrix,
    least_squares,
    linear_predictor_sql,
    non_negative_least_squares,
)
from gridshare.operators.tiling import cell_index
from gridshare.operators.zones import SURVEY_GEOID
from gridshare.plans.study import Study
from gridshare.settings import (
    CATEGORIES,
    DEFAULT_SETTINGS,
    SURVEY_MEASURES,
    StudySettings,
)
from gridshare.sources.inputs import Inputs
from gridshare.sources.tables import materialize

# Grouping expressions used as features to predict a building's category, mapped to their weights.
CATEGORY_FEATURE_GROUPS = {
    "census_block_geoid": 0.5,
    f"{cell_index('x', 60)}, {cell_index('y', 60)}": 0.5,
    f"{cell_index('x + 40', 150)}, {cell_index('y + 40', 150)}, census_block_geoid": 0.5,
    "floor(3 * log2(building_area_sqm))": 1.0,
}

# Predictors of log median income.
INCOME_LEVELS = (
    "ln(try_divide(income_total, households_total))",
    "ln(try_divide(income_total, pop_total))",
)
LIFESTYLE_RATES = {
    "no_car_rate": ("hh_no_car_total", "households_total"),
    "degree_rate": ("bachelors_plus_total", "pop_25_plus_total"),
    "transit_rate": ("took_transit_total", "workers_16_plus_total"),
    "home_rate": ("worked_from_home_total", "workers_16_plus_total"),
}

# K-means converges in a finite number of iterations, so maxIter is left effectively unbounded.
CONVERGENCE_PARAMS = {"tol": 1e-9, "maxIter": 2**31 - 1}


def fit_population_densities(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate residents and jobs per square metre for each building category, to validate the fixed weights.

    Each target uses a non-negative least-squares fit of block totals on the blocks' building area by category.
    """
    study = Study(spark, data_dir, study_dir, settings)
    features = [f"area_{i}" for i in range(len(CATEGORIES))]
    area_aggs = {
        feature: f"sum(if(category = '{category}', building_area_sqm, 0))"
        for feature, category in zip(features, CATEGORIES)
    }
    buildings = add_land_use_category(
        build_footprint_sites(study.tagged_footprints()), study.dictionary
    )
    area_by_block = summarize(buildings, ["census_block_geoid AS geoid"], area_aggs)
    blocks = materialize(
        study.blocks.filter("pop_total IS NOT NULL").join(area_by_block, "geoid")
    )

    targets = ["pop_total", "jobs_total"]
    gram = compute_gram_matrix(blocks, features + targets)
    rmse_aggs, rows = {}, []
    for target_index, target in enumerate(targets, len(features)):
        densities = non_negative_least_squares(
            gram, len(features), target_index
        ).tolist()
        rmse_aggs[f"{target}_rmse"] = (
            f"sqrt(avg(pow({target} - {linear_predictor_sql(densities, features)}, 2)))"
        )
        rows += [
            f"'{target}', '{name}', {density!r}D, {target}_rmse"
            for name, density in zip(CATEGORIES, densities)
        ]
    return summarize(blocks, [], rmse_aggs | {"block_count": "count(*)"}).selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) AS (target, category, per_sqm, rmse)",
        "block_count",
    )


def fit_transit_share(
    spark: SparkSession, data_dir: str, study_dir: str | None = None
) -> DataFrame:
    """Regress transit mode share on car ownership and job access, and project added ridership from the upgrade."""
    columns = ["took_transit_pct", "hh_no_car_pct", "workers_16_plus_total AS workers"]
    hexes = Study(spark, data_dir, study_dir).job_access(columns).filter("workers > 0")
    baseline, upgraded = (
        ["1", "hh_no_car_pct", f"log1p(greatest({name}_jobs, 0))"]
        for name in ("transit", "upgrade")
    )
    coefs = least_squares(
        compute_gram_matrix(hexes, [*baseline, "took_transit_pct"], "workers"),
        range(len(baseline)),
        len(baseline),
    )
    return hexes.selectExpr(
        "grid_id",
        "took_transit_pct",
        f"{linear_predictor_sql(coefs, baseline)} AS fitted_share",
        f"{linear_predictor_sql(coefs, upgraded)} AS upgrade_share",
        "(upgrade_share - fitted_share) * workers AS added_riders",
    )


def predict_building_category(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict each building's category from its area and neighbours, for use where the land-use label is unknown.

    Uses naive Bayes with leave-one-out category counts over the training buildings that share each feature value.
    Priors are uniform so that rare categories are also predicted. Ids divisible by 5 are held out for testing.
    """
    study = Study(spark, data_dir, study_dir, settings)
    labels = study.dictionary.selectExpr(
        "landuse", "building_category AS known_category"
    )
    split = "CASE WHEN known_category IS NULL THEN 'unlabelled' WHEN objectid % 5 = 0 THEN 'test' ELSE 'train' END"
    labelled = (
        study.tagged_footprints()
        .filter("building_area_sqm > 0")
        .join(labels, "landuse", "left")
    )
    buildings = materialize(
        labelled.selectExpr("* EXCEPT (landuse)", f"{split} AS split")
    )
    keys = ["objectid", "known_category", "split"]

    class_counts = dict(
        sorted(
            buildings.filter("split = 'train'")
            .groupBy("known_category")
            .count()
            .collect()
        )
    )
    if not class_counts:
        return buildings.selectExpr(*keys, "string(NULL) AS predicted_category")
    categories = F.lit(list(class_counts))
    label = F.when(
        F.expr("split = 'train'"),
        F.array_position(categories, F.col("known_category")) - 1,
    )
    scores = _compute_category_scores(
        buildings.withColumn("label", label), keys, list(class_counts.values())
    )
    argmax = F.expr("int(array_position(scores, array_max(scores)))")
    return scores.select(
        *keys, F.element_at(categories, argmax).alias("predicted_category")
    )


def _compute_category_scores(
    buildings: DataFrame, keys: Sequence[str], class_counts: Sequence[int]
) -> DataFrame:
    """Compute ``scores`` per building: for each label, a weighted sum of log feature counts scaled by class frequency."""
    rows = ", ".join(
        f"xxhash64({i}, {expr}), {weight}D"
        for i, (expr, weight) in enumerate(CATEGORY_FEATURE_GROUPS.items())
    )
    features = buildings.selectExpr(
        *keys,
        "label",
        f"stack({len(CATEGORY_FEATURE_GROUPS)}, {rows}) AS (clue, trust)",
    )
    feature_counts = with_group_aggregates(
        features,
        ["clue"],
        {f"seen_{i}": f"count_if(label = {i})" for i in range(len(class_counts))},
    )
    score_exprs = (
        f"round(sum(trust * log1p((seen_{i} - int(label <=> {i})) * {sum(class_counts) / class_count!r}D)) * 1e9)"
        for i, class_count in enumerate(class_counts)
    )
    return summarize(
        feature_counts, keys, {"scores": f"array({', '.join(score_exprs)})"}
    )


def impute_median_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute suppressed median incomes with a log-linear model of each block group's other estimates.

    Groups that also lack total income fall back to a model that uses only the rates. Tracts ending in 0 or 5 are held
    out for testing, and predictions are clipped to the training range.
    """
    measure_exprs = {
        name: " + ".join(f"if({code} >= 0, {code}, NULL)" for code in codes)
        for name, codes in SURVEY_MEASURES.items()
    }
    split = "CASE WHEN reported_income IS NULL THEN 'missing' WHEN tract RLIKE '[05]$' THEN 'test' ELSE 'train' END"
    survey = Inputs(spark, data_dir).table("survey_groups")
    income_features = {f"level_{i}": expr for i, expr in enumerate(INCOME_LEVELS)}
    features = _clustering_feature_exprs() | income_features
    groups = survey.selectExpr(
        f"{SURVEY_GEOID} AS geoid", "tract", *alias_exprs(measure_exprs)
    ).selectExpr(
        "geoid",
        "nullif(median_income, 0) AS reported_income",
        f"{split} AS split",
        *alias_exprs(features),
    )
    train = groups.filter("split = 'train'")

    min_income, max_income, *means = train.selectExpr(
        "min(reported_income)",
        "max(reported_income)",
        *(f"coalesce(avg({name}), 0D)" for name in features),
    ).first()
    prediction_expr = "double(NULL)"
    if min_income is not None:
        terms = [
            "1",
            *(
                f"coalesce({name} - {mean!r}D, 0D)"
                for name, mean in zip(features, means)
            ),
        ]
        has_income = " AND ".join(f"{name} IS NOT NULL" for name in income_features)
        full_model_expr = _fit_log_income_model(train.filter(has_income), terms)
        reduced_model_expr = _fit_log_income_model(
            train, terms[: -len(income_features)]
        )
        estimate_expr = f"exp(coalesce(if({has_income}, {full_model_expr}, NULL), {reduced_model_expr}))"
        prediction_expr = (
            f"least(greatest({estimate_expr}, {min_income!r}D), {max_income!r}D)"
        )
    return groups.selectExpr(
        "geoid",
        "split",
        "reported_income",
        f"{prediction_expr} AS predicted_income",
        "coalesce(reported_income, predicted_income) AS filled_income",
    )


def _fit_log_income_model(train: DataFrame, terms: Sequence[str]) -> str:
    gram = compute_gram_matrix(train, [*terms, "ln(reported_income)"])
    return (
        linear_predictor_sql(least_squares(gram, range(len(terms)), len(terms)), terms)
        if gram.any()
        else "double(NULL)"
    )


def cluster_neighbourhoods(
    spark: SparkSession,
    data_dir: str,
    type_count: int = 5,
    seed: int = 2025,
    partitions: int = 8,
) -> DataFrame:
    """Cluster block groups by car ownership, education and commuting, running k-means to convergence.

    The training data is hash-partitioned by id, so ``partitions`` affects the initial centroids, as does ``seed``.
    """
    rates = (
        Study(spark, data_dir)
        .groups.selectExpr("geoid", *alias_exprs(_clustering_feature_exprs()))
        .dropna()
    )
    type_count = rates.select(*LIFESTYLE_RATES).distinct().limit(type_count).count()
    if type_count < 2:
        return rates.selectExpr("*", "0 AS type_id")
    vectors = VectorAssembler(
        inputCols=list(LIFESTYLE_RATES), outputCol="features"
    ).transform(rates)
    partitioned = vectors.repartition(partitions, "geoid").sortWithinPartitions("geoid")
    k_means = KMeans(
        k=type_count,
        initSteps=type_count,
        seed=seed,
        predictionCol="type_id",
        **CONVERGENCE_PARAMS,
    )
    return k_means.fit(partitioned).transform(vectors).drop("features")


def _clustering_feature_exprs() -> dict[str, str]:
    """Return SQL for each rate, clipped to [0, 1]; null if the numerator is null or the denominator isn't positive."""
    return {
        name: f"if({denom} > 0 AND {numer} IS NOT NULL, least(greatest({numer} / {denom}, 0D), 1D), NULL)"
        for name, (numer, denom) in LIFESTYLE_RATES.items()
    }
