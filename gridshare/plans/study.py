"""Reusable pipeline stages of the accessibility study for a single input directory."""

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.operators.access import (
    attach_scenarios,
    compute_cumulative_access,
    add_scenario_gaps,
)
from gridshare.operators.apportion import (
    add_land_use_category,
    derive_rates,
    build_footprint_sites,
    aggregate_sites,
    allocate_to_blocks,
    allocate_to_sites,
    build_placeholder_sites,
    add_site_weights,
)
from gridshare.operators.geometry import with_interior_point
from gridshare.operators.groups import summarize, sum_exprs
from gridshare.operators.placement import (
    ORIGINAL_ID,
    enrich_buildings,
    build_grid_index,
    locate_sites,
    get_location_tags,
    allocate_to_buildings,
    to_points,
)
from gridshare.operators.spatial import TagIndex, explode_grid_ids, zonal_sum
from gridshare.operators.stored_index import StoredIndex
from gridshare.operators.tiling import materialize_trapezoids, with_attributes
from gridshare.operators.zones import (
    attach_jobs,
    clean_block_groups,
    clean_census_blocks,
)
from gridshare.session import run_concurrently, sparing_disk
from gridshare.settings import (
    DEFAULT_SETTINGS,
    HEADLINE_MEASURES,
    MEASURES,
    SCENARIO_PREFIXES,
    SCENARIOS,
    StudySettings,
)
from gridshare.sources.inputs import Inputs
from gridshare.sources.manifest import StoredRun
from gridshare.sources.matrix_store import MatrixStore
from gridshare.sources.tables import materialize, union_with_label, union_all

# The single attribute column that the study uses from each polygon layer.
LAYER_TAGS = {"land_use": "desc2020", "block_shapes": "geoid", "hex_grid": "grid_id"}


class Study:
    """Builds each pipeline stage from the raw inputs.

    If ``study_dir`` points to the output of a completed full run, its block, building and hex tables are read instead
    of recomputed, and its settings apply. Settings that match neither that run's nor the defaults raise an error.
    If ``matrix_dir`` points to the output of ``load_travel_matrices``, that table is used instead of the raw matrices.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | Inputs,
        study_dir: str | None = None,
        settings: StudySettings = DEFAULT_SETTINGS,
        matrix_dir: str | None = None,
    ) -> None:
        self.spark = spark
        self.inputs = (
            data_dir if isinstance(data_dir, Inputs) else Inputs(spark, data_dir)
        )
        self.matrix_dir = matrix_dir
        self.study_dir = study_dir
        self._asked_settings = settings
        self._grounds: dict[str, DataFrame] = {}
        self._indexes: dict[bool, TagIndex] = {}

    @cached_property
    def settings(self) -> StudySettings:
        stored = self.study_dir and StoredRun(self.spark, self.study_dir).settings
        if stored and self._asked_settings not in (stored, DEFAULT_SETTINGS):
            raise ValueError(
                f"The run in {self.study_dir} was made with {stored}, not with {self._asked_settings}"
            )
        return stored or self._asked_settings

    def stored(self, name: str) -> DataFrame:
        """Read a table from the completed run. Raise if it is missing, partially written or stale."""
        return StoredRun(self.spark, self.study_dir).read(name)

    def matrices(self, scenarios: Iterable[str] = SCENARIOS) -> DataFrame:
        """Return the scenarios' origin-destination pairs. Stored matrices join on destination without a shuffle."""
        if self.matrix_dir:
            return MatrixStore(self.spark, f"{self.matrix_dir}/travel_matrices").read(
                scenarios
            )
        return self.inputs.matrices(scenarios)

    def grounds(self, *names: str) -> list[DataFrame]:
        """Return polygon layers decomposed into trapezoids for spatial joins, each with its attribute column."""
        trapezoids = self._stacked_ground(names)
        return [
            with_attributes(
                trapezoids.filter(f"layer = '{name}'"), f"tag AS {LAYER_TAGS[name]}"
            )
            for name in names
        ]

    def _stacked_ground(self, names: Sequence[str]) -> DataFrame:
        """Union the layers' trapezoids with ``layer`` and ``tag``. New layers are decomposed in one pass and cached."""
        uncached = [name for name in names if name not in self._grounds]
        if uncached:
            layers = {
                name: with_attributes(
                    self.inputs.table(name), f"{LAYER_TAGS[name]} AS tag"
                )
                for name in uncached
            }
            self._grounds |= dict.fromkeys(
                uncached,
                materialize_trapezoids(
                    union_with_label(layers, "layer"), self.settings.cell_size
                ),
            )
        return union_all(dict.fromkeys(self._grounds[name] for name in names)).filter(
            F.col("layer").isin(*names)
        )

    @cached_property
    def dictionary(self) -> DataFrame:
        return self.inputs.dictionary()

    @cached_property
    def groups(self) -> DataFrame:
        """Block groups with named survey measures."""
        return clean_block_groups(self.inputs.table("survey_groups"))

    @cached_property
    def census(self) -> DataFrame:
        """Blocks with their population."""
        return clean_census_blocks(self.inputs.table("census_blocks"))

    @cached_property
    def blocks(self) -> DataFrame:
        """Blocks with their population and jobs."""
        return attach_jobs(self.census, self.inputs.table("workplace_jobs"))

    @cached_property
    def apportioned_blocks(self) -> DataFrame:
        """Blocks with all measures."""
        return (
            self.stored("blocks_apportioned")
            if self.study_dir
            else allocate_to_blocks(self.groups, self.blocks)
        )

    @cached_property
    def study_cells(self) -> DataFrame:
        """The ``grid_id`` and ``shape`` of the hexes that intersect the study area."""
        if self.study_dir:
            return self.stored("hex_apportioned").select("grid_id", "shape")
        intersecting_ids = (
            self.index(grid=True).meeting("grid_ids", "landuse").toDF("grid_id")
        )
        return self.inputs.table("hex_grid").join(
            intersecting_ids, "grid_id", "left_semi"
        )

    def index(self, grid: bool = False) -> TagIndex:
        """Return the cached point-in-polygon index over land use, blocks and, optionally, the hex grid."""
        if grid not in self._indexes:
            names = _indexed_layers(grid)
            layer_index_expr = f"int(array_position(array{names!r}, layer) - 1)"
            layers = with_attributes(
                self._stacked_ground(names),
                f"{layer_index_expr} AS _layer",
                "tag AS _tag",
            )
            self._indexes[grid] = TagIndex.of_stack(
                layers, get_location_tags(grid), self.settings.cell_size
            )
        return self._indexes[grid]

    def stored_index(self, path: str, grid: bool = False) -> StoredIndex:
        """Return a file-backed ``index`` for reuse across batches of points. It is rebuilt if a layer has changed."""
        return StoredIndex(
            self.spark,
            path,
            lambda: self.index(grid),
            self.inputs.fingerprints(_indexed_layers(grid)),
        )

    @cached_property
    def _stored_blocks(self) -> DataFrame:
        return materialize(self.apportioned_blocks)

    def _prepare_spreading(self, grid: bool = False) -> None:
        """Build the index, blocks and land-use dictionary concurrently, reusing any that are already cached."""
        run_concurrently(
            self.spark,
            lambda: self.index(grid),
            lambda: self._stored_blocks,
            lambda: self.dictionary,
        )

    def tagged_footprints(self) -> DataFrame:
        """Return each footprint's ``objectid``, area, interior point, land use and block."""
        if self.study_dir:
            return with_interior_point(self.stored("buildings_enriched"), "_area").drop(
                "_area", "shape"
            )
        return self.index().tag(
            to_points(self.inputs.table("footprints").select("objectid", "shape"))
        )

    def enriched_footprints(self) -> DataFrame:
        """Return each footprint's ``objectid``, shape, area, land use and block."""
        return enrich_buildings(
            self.inputs.table("footprints").select("objectid", "shape"), self.index()
        )

    def buildings(self) -> DataFrame:
        """Return the building table: footprints and placeholders with their geometry and all measures."""
        if self.study_dir:
            return self.stored("buildings_apportioned")
        read_table = self.inputs.table
        res_percent = self.settings.mixed_use_res_percent
        self._prepare_spreading()
        dictionary = self.dictionary
        blocks = self._stored_blocks
        tagged = materialize(self.tagged_footprints().drop("x", "y"))
        return allocate_to_buildings(
            blocks,
            tagged,
            read_table("footprints"),
            read_table("block_shapes"),
            dictionary,
            res_percent,
        )

    def sites(
        self, grid: bool = False, block_outlines: DataFrame | None = None
    ) -> DataFrame:
        """Return footprints within a block, plus a placeholder per census block or per row of ``block_outlines``."""
        if block_outlines is None:
            block_outlines = self.census.select("geoid").join(
                self.inputs.table("block_shapes"), "geoid", "left"
            )
        if not self.study_dir:
            return locate_sites(
                self.inputs.table("footprints"), block_outlines, self.index(grid)
            )
        placeholders = build_placeholder_sites(
            to_points(block_outlines).drop("building_area_sqm")
        )
        sites = build_footprint_sites(self.tagged_footprints()).unionByName(
            placeholders, allowMissingColumns=True
        )
        return (
            build_grid_index(*self.grounds("hex_grid"), self.settings.cell_size).tag(
                sites
            )
            if grid
            else sites
        )

    def weigh(self, sites: DataFrame) -> DataFrame:
        """Add land-use categories, tiers and allocation weights to the sites."""
        return add_site_weights(
            materialize(add_land_use_category(sites, self.dictionary)),
            self.settings.mixed_use_res_percent,
        )

    def spread(self, sites: DataFrame, conserve: bool = False) -> DataFrame:
        """Allocate every block measure to the sites."""
        return allocate_to_sites(self.apportioned_blocks, self.weigh(sites), conserve)

    def building_rows(self, grid: bool = False) -> DataFrame:
        """Return each building row's ``original_id``, block, median income and headline measures.

        If ``grid`` is set, also include its point and the ``grid_ids`` of the hexes that cover it.
        """
        columns = [
            "original_id",
            "census_block_geoid",
            "expected_median_income",
            *HEADLINE_MEASURES,
        ]
        if not self.study_dir:
            sites = self.sites(grid=True) if grid else self.sites().drop("x", "y")
            buildings = self.spread(sites).selectExpr(
                "*", f"{ORIGINAL_ID} AS original_id"
            )
        elif grid:
            points = to_points(self.buildings()).select("objectid", "x", "y", *columns)
            buildings = build_grid_index(
                *self.grounds("hex_grid"), self.settings.cell_size
            ).tag(points)
        else:
            buildings = self.buildings()
        return buildings.select(*columns, *(["x", "y", "grid_ids"] if grid else []))

    def land_use_shares(self) -> DataFrame:
        """Return area and measures by block and land use. Each row aggregates ``row_count`` building rows."""
        if self.study_dir:
            return self.buildings().selectExpr("*", "1L AS row_count")
        return self.spread(aggregate_sites(self.sites()))

    @cached_property
    def located_shares(self) -> DataFrame:
        """Measures by block, ``grid_ids`` and ``has_point``. Each row aggregates ``row_count`` building rows.

        For a completed run, only the headline measures are included, since its hex table already totals the others.
        """
        location_exprs = ["grid_ids", "x IS NOT NULL AS has_point"]
        if not self.study_dir:
            self._prepare_spreading(grid=True)
            return allocate_to_sites(
                self._stored_blocks,
                self.weigh(aggregate_sites(self.sites(grid=True), location_exprs)),
            )
        positive_flags = (f"{name} > 0 AS has_{name}" for name in HEADLINE_MEASURES)
        group_keys = [
            "census_block_geoid",
            "expected_median_income",
            *location_exprs,
            *positive_flags,
        ]
        agg_exprs = {"row_count": "count(*)"} | sum_exprs(HEADLINE_MEASURES)
        return materialize(
            summarize(self.building_rows(grid=True), group_keys, agg_exprs)
        )

    @property
    def hex_shares(self) -> DataFrame:
        """Each block's contribution of ``located_shares`` to each ``grid_id``, inside or outside the study area."""
        return explode_grid_ids(self.located_shares)

    def hex_totals(self) -> DataFrame:
        """Return the study area's hexes with the sum of every measure."""
        if self.study_dir:
            return self.stored("hex_apportioned").select("grid_id", "shape", *MEASURES)
        self._prepare_spreading(grid=True)
        shares, cells = run_concurrently(
            self.spark, lambda: self.hex_shares, lambda: materialize(self.study_cells)
        )
        return zonal_sum(shares, cells, MEASURES)

    def hexes(self, *columns: str) -> DataFrame:
        """Select ``grid_id`` and the given totals, rates or expressions over them, materialized for reuse."""
        with sparing_disk(self.spark):
            return materialize(
                derive_rates(self.hex_totals()).selectExpr("grid_id", *columns)
            )

    def job_access(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return ``hexes`` with each scenario's prefixed ``jobs_access_total`` and the gaps between scenarios.

        ``car_jobs``, ``transit_jobs`` and ``upgrade_jobs`` hold the same totals with nulls coalesced to 0.
        """
        cells = self.hexes("jobs_total", *columns)
        measures = {"jobs_access_total": "jobs_total"}
        wide_access = attach_scenarios(
            cells, compute_cumulative_access(self.matrices(), cells, measures), measures
        )
        fill_exprs = (
            f"coalesce({SCENARIO_PREFIXES[name]}jobs_access_total, 0D) AS {name}_jobs"
            for name in SCENARIOS
        )
        return materialize(add_scenario_gaps(wide_access).selectExpr("*", *fill_exprs))


def _indexed_layers(grid: bool) -> tuple[str, ...]:
    return ("land_use", "block_shapes", *(["hex_grid"] if grid else []))
