"""Incremental refresh of the study's tables, recomputing only the rows affected by footprint edits."""

from pyspark.sql import DataFrame, SparkSession

from gridshare.operators.apportion import (
    derive_rates,
    build_footprint_sites,
    allocate_site_measures,
    allocate_to_sites,
    build_placeholder_sites,
)
from gridshare.operators.edits import pending_changes, unedited
from gridshare.operators.groups import summarize, sum_exprs
from gridshare.operators.placement import (
    BUILDING_VALUES,
    ORIGINAL_ID,
    enrich_buildings,
    to_points,
)
from gridshare.operators.spatial import explode_grid_ids, zonal_sum
from gridshare.plans.full_run import BUILDING_INPUTS
from gridshare.plans.study import Study
from gridshare.plans.updates import decoded_feed
from gridshare.session import sparing_disk
from gridshare.settings import HEADLINE_MEASURES, MEASURES
from gridshare.sources.files import output_folder
from gridshare.sources.keyed_table import KeyedTable
from gridshare.sources.manifest import require_same_sources
from gridshare.sources.tables import Scratch, read_or_build, union_all

BLOCK = "census_block_geoid"

_WEIGHTS = ("res_weight", "job_weight")
_SITE_COLUMNS = (
    "original_id",
    BLOCK,
    "landuse",
    "building_area_sqm",
    *_WEIGHTS,
    "grid_ids",
)
_BUILDING_COLUMNS = ("original_id", *BUILDING_VALUES, "grid_ids")


def refresh_hexes_after_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to the stored study, and return each hex's unedited baseline and current totals.

    If ``output_dir`` has no study yet, it is first built from the unedited footprints. Only the feed may change
    afterwards: a study built from a different version of any other input is rejected.
    """
    with sparing_disk(spark):
        incremental = IncrementalStudy(
            Study(spark, data_dir), f"{output_folder(spark, output_dir)}/live_study"
        )
        incremental.apply(decoded_feed(incremental.study.inputs))
    return incremental.baseline.join(
        incremental.hexes.read().select("grid_id", *HEADLINE_MEASURES), "grid_id"
    )


class IncrementalStudy:
    """Study tables that support upserts. Missing tables are built on initialization.

    Footprint and building rows store their ``grid_ids`` to avoid repeating spatial lookups for unchanged rows.
    Polygon layers are persisted as a spatial index, so they are decomposed only once.
    """

    def __init__(self, study: Study, folder: str) -> None:
        spark = study.spark
        read_input = study.inputs.table
        settings = {"mixed_use_res_percent": study.settings.mixed_use_res_percent}
        require_same_sources(
            spark,
            folder,
            study.inputs.fingerprints([*BUILDING_INPUTS, "hex_grid"]) | settings,
        )
        self.study = study
        self.footprints = KeyedTable(
            spark, f"{folder}/buildings_enriched", ["objectid"]
        )
        self.buildings = KeyedTable(
            spark, f"{folder}/buildings_apportioned", [BLOCK, "original_id"]
        )
        self.hexes = KeyedTable(spark, f"{folder}/hex_apportioned", ["grid_id"])
        self.unfinished = KeyedTable(spark, f"{folder}/unfinished", [BLOCK, "grid_id"])

        self.index = study.stored_index(f"{folder}/index", grid=True)
        self.blocks = read_or_build(
            spark, f"{folder}/blocks_apportioned", self._located_blocks
        )
        if not self.footprints.exists():
            self.footprints.replace(
                enrich_buildings(unedited(read_input("footprints")), self.index.whole())
            )
        if not self.buildings.exists():
            self.buildings.replace(
                self._spread(self.footprints.read(), self.blocks).select(
                    *_BUILDING_COLUMNS
                )
            )
        if not self.hexes.exists():
            self.hexes.replace(
                self._hex_rows(
                    _aggregate_weights(self.buildings.read()), study.study_cells
                )
            )
        self.baseline = read_or_build(
            spark,
            f"{folder}/hex_baseline",
            lambda: self.hexes.read().selectExpr(
                "grid_id", "pop_total AS pop_before", "jobs_total AS jobs_before"
            ),
        )

    def apply(self, decoded_edits: DataFrame) -> None:
        """Tag changed footprints, reapportion their old and new blocks, and reaggregate those blocks' hexes.

        The footprints table is written last because change detection compares against it. Before any table is
        updated, the affected block and hex keys are recorded in ``unfinished``. The next run can therefore recover
        from an interruption at any point, even if later edits supersede the ones that were being applied.
        """
        with Scratch() as scratch:
            footprints = self.footprints.read()
            buildings = self.buildings.read()
            changes = scratch.store(
                pending_changes(decoded_edits, self.footprints.read(only=decoded_edits))
            )
            retry_keys = [self.unfinished.read()] if self.unfinished.exists() else []
            if union_all([changes, *retry_keys]).isEmpty():
                return
            points = scratch.store(to_points(changes.select("objectid", "shape")))
            changes = scratch.store(
                changes.join(
                    self.index.near(points).tag(points).drop("x", "y"), "objectid"
                )
            )
            affected_rows = union_all(
                [self.footprints.read(only=changes), changes, *retry_keys]
            )
            affected_blocks = scratch.store(
                affected_rows.select(BLOCK).dropna().distinct()
            )

            unchanged = footprints.join(affected_blocks, BLOCK, "left_semi").join(
                changes, "objectid", "left_anti"
            )
            blocks = self.blocks.join(
                affected_blocks.withColumnRenamed(BLOCK, "geoid"), "geoid", "left_semi"
            )
            sites = scratch.store(
                self._spread(unchanged.unionByName(changes), blocks).select(
                    *_SITE_COLUMNS
                )
            )
            old_rows = buildings.select(*self.buildings.key, "grid_ids")
            old_rows = scratch.store(old_rows.join(affected_blocks, BLOCK, "left_semi"))
            hex_ids = (
                union_all(
                    [explode_grid_ids(old_rows), explode_grid_ids(sites), *retry_keys]
                )
                .select("grid_id")
                .dropna()
            )
            cells = scratch.store(
                self.hexes.read(only=hex_ids.distinct()).select("grid_id", "shape")
            )

            pending_keys = union_all([affected_blocks, cells.select("grid_id")])
            self.unfinished.replace(pending_keys)
            unaffected_weights = _aggregate_weights(buildings).join(
                affected_blocks, BLOCK, "left_anti"
            )
            self.hexes.upsert(
                self._hex_rows(
                    unaffected_weights.unionByName(_aggregate_weights(sites)), cells
                )
            )
            deleted_rows = old_rows.join(sites, list(self.buildings.key), "left_anti")
            self.buildings.upsert(
                self._with_measures(sites).select(*_BUILDING_COLUMNS),
                remove=deleted_rows,
            )
            self.footprints.upsert(changes)
            self.unfinished.replace(pending_keys.limit(0))

    def _located_blocks(self) -> DataFrame:
        tagged = self.index.whole().tag(
            to_points(self.study.inputs.table("block_shapes"))
        )
        return self.study.apportioned_blocks.join(
            tagged.select("geoid", "grid_ids"), "geoid", "left"
        )

    def _spread(self, footprints: DataFrame, blocks: DataFrame) -> DataFrame:
        tags = footprints.select(
            "objectid", "building_area_sqm", "landuse", BLOCK, "grid_ids"
        )
        sites = union_all(
            [
                build_footprint_sites(tags),
                build_placeholder_sites(blocks.select("geoid", "grid_ids")),
            ]
        )
        allocated = allocate_to_sites(blocks.drop("grid_ids"), self.study.weigh(sites))
        return allocated.selectExpr("*", f"{ORIGINAL_ID} AS original_id")

    def _with_measures(self, sites: DataFrame) -> DataFrame:
        return allocate_site_measures(
            sites.join(
                self.blocks.drop("grid_ids").withColumnRenamed("geoid", BLOCK), BLOCK
            )
        )

    def _hex_rows(self, weights: DataFrame, cells: DataFrame) -> DataFrame:
        return derive_rates(
            zonal_sum(explode_grid_ids(self._with_measures(weights)), cells, MEASURES)
        )


def _aggregate_weights(sites: DataFrame) -> DataFrame:
    """Sum weights by block and ``grid_ids``. Deriving measures from these avoids shuffling per-building measures."""
    return summarize(sites, [BLOCK, "grid_ids"], sum_exprs(_WEIGHTS))
