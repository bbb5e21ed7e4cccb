"""Building layer versioning jobs: full version history and change detection between two deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.operators.edits import USABLE, first_versions, revised_versions
from gridshare.operators.matching import match_by_overlap
from gridshare.plans.footprints import FOOTPRINT_CELL_SIZE
from gridshare.plans.updates import (
    decoded_feed,
    merge_footprint_edits,
    quarantine_unusable,
)
from gridshare.session import sparing_disk
from gridshare.sources.files import output_folder, passing_folder
from gridshare.sources.inputs import Inputs
from gridshare.sources.keyed_table import KeyedTable
from gridshare.sources.schemas import INPUTS
from gridshare.sources.tables import Scratch, write_table


def footprint_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into the SCD Type 2 table ``footprint_history`` and return all footprint versions.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null means unbounded. The history is
    seeded from the footprints, and the result is the same regardless of late arrival, replays or batching of edits.
    Invalid edits are written to ``edit_quarantine``.
    """
    inputs = Inputs(spark, data_dir)
    output_path = output_folder(spark, output_dir)
    table = _history_table(spark, output_path)
    edits = decoded_feed(inputs)
    if not table.exists():
        table.replace(first_versions(inputs.table("footprints")))
    quarantine_unusable(edits, output_path)
    table.upsert(revised_versions(edits.filter(USABLE), table.read()))
    return _read_versions(table)


def footprints_as_of(
    spark: SparkSession,
    data_dir: str,
    history_dir: str | None = None,
    instant: str = "2025-04-01T00:00:00Z",
) -> DataFrame:
    """Return a snapshot of the building layer as of ``instant``, in the footprints schema, for use as study input.

    ``history_dir`` is the output directory of ``footprint_history``. If omitted, the history is built first.
    """
    versions = (
        _read_versions(_history_table(spark, history_dir))
        if history_dir
        else footprint_history(spark, data_dir)
    )
    as_of_ts = F.to_timestamp(F.lit(instant))
    started, expired = (
        F.col(bound) <= as_of_ts for bound in ("valid_from", "valid_to")
    )
    return versions.filter(
        F.nvl(started, F.lit(True)) & ~F.nvl(expired, F.lit(False))
    ).select(*INPUTS["footprints"])


def match_footprint_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_dir: str | None = None,
    min_overlap: float = 0.5,
) -> DataFrame:
    """Match the footprints to those in ``new_dir`` by outline alone, and store that as ``footprint_crosswalk``.

    Ids prove nothing here. Without ``new_dir``, the layer after the change feed stands in for the new delivery.
    """
    old_footprints = Inputs(spark, data_dir).table("footprints")
    with sparing_disk(spark), Scratch() as scratch:
        if new_dir:
            new_footprints = Inputs(spark, new_dir).table("footprints")
        else:
            with passing_folder(spark) as temp_dir:
                new_footprints = scratch.store(
                    merge_footprint_edits(spark, data_dir, temp_dir).select(
                        "objectid", "shape"
                    )
                )
        matches = match_by_overlap(
            old_footprints, new_footprints, "objectid", min_overlap, FOOTPRINT_CELL_SIZE
        )
    return write_table(
        matches, f"{output_folder(spark, output_dir)}/footprint_crosswalk"
    )


def _history_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{base_dir}/footprint_history", ["objectid", "valid_from"]
    )


def _read_versions(table: KeyedTable) -> DataFrame:
    return table.read().filter("version IS NOT NULL")
