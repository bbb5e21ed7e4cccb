"""Streaming jobs for footprint edits. Deduplication uses no watermark, because late edits must always be counted."""

from pyspark.sql import DataFrame, SparkSession

from gridshare.operators.edits import decode_edits
from gridshare.operators.groups import summarize
from gridshare.operators.placement import to_points
from gridshare.operators.zones import zone_key_sql
from gridshare.plans.study import Study
from gridshare.settings import COUNTY
from gridshare.sources.files import output_folder
from gridshare.sources.inputs import Inputs
from gridshare.sources.keyed_table import KeyedTable
from gridshare.sources.tables import Scratch
from gridshare.streaming.runner import (
    FILES_PER_BATCH,
    collapse_duplicates,
    run_available,
)

SECONDS_PER_DAY = 86_400


def stream_tag_edits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Tag inserted and updated footprints with their area, land use and block, and upsert them into ``tagged_edits``.

    Edits without a readable geometry are quarantined in ``untagged_edits``. Redelivered edits are deduplicated against
    the target table, so the stream is stateless.
    """
    study = Study(spark, data_dir)
    output = output_folder(spark, output_dir)
    index = study.stored_index(f"{output}/tagged_edits_index")
    tagged = KeyedTable(spark, f"{output}/tagged_edits", ["edit_id"])
    quarantine = KeyedTable(spark, f"{output}/untagged_edits", ["edit_id"])

    def tag_batch(batch: DataFrame, _: int, scratch: Scratch) -> DataFrame:
        edits = scratch.store(decode_edits(batch.dropDuplicates(["edit_id"])))
        quarantine.upsert(edits.filter("status != 'ok'").drop("srid", "shape"))
        new_edits = (
            edits.join(tagged.read(only=edits), "edit_id", "left_anti")
            if tagged.exists()
            else edits
        )
        points = scratch.store(
            to_points(
                new_edits.filter("status = 'ok'").select("edit_id", "objectid", "shape")
            )
        )
        return index.near(points).tag(points).drop("x", "y")

    inserts_and_updates = study.inputs.stream(
        "footprint_edits", files_per_batch
    ).filter("op != 'delete'")
    return run_available(inserts_and_updates, tagged, tag_batch)


def stream_latest_edits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each footprint's latest edit in ``latest_edits``, ordered by event time rather than arrival time."""
    edits = _read_deduplicated_edits(
        Inputs(spark, data_dir), files_per_batch, "objectid", "op", "edited_at"
    )
    latest = "max(struct(edited_at, edit_id, op))"
    agg_exprs = {
        "last_edit_id": f"{latest}.edit_id",
        "last_edited_at": f"{latest}.edited_at",
        "first_edited_at": "min(edited_at)",
        "deleted": f"{latest}.op = 'delete'",
        "edit_count": "count(*)",
    }
    table = KeyedTable(
        spark, f"{output_folder(spark, output_dir)}/latest_edits", ["objectid"]
    )
    return run_available(summarize(edits, table.key, agg_exprs), table)


def stream_daily_edit_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count edits by UTC day, county and operation in ``daily_edit_counts``, updating past days as late edits arrive."""
    edits = _read_deduplicated_edits(
        Inputs(spark, data_dir),
        files_per_batch,
        f"date_from_unix_date(int(floor(unix_seconds(edited_at) / {SECONDS_PER_DAY}))) AS edit_day",
        f"{zone_key_sql('blockgroupid', COUNTY)} AS county",
        "op",
        f"unix_micros(received_at) - unix_micros(edited_at) > {SECONDS_PER_DAY * 10**6} AS late",
    )
    op_counts = {
        f"{op}s": f"count_if(op = '{op}')" for op in ("insert", "update", "delete")
    }
    agg_exprs = (
        {"edit_count": "count(*)"} | op_counts | {"late_edits": "count_if(late)"}
    )
    table = KeyedTable(
        spark,
        f"{output_folder(spark, output_dir)}/daily_edit_counts",
        ["edit_day", "county"],
    )
    return run_available(summarize(edits, table.key, agg_exprs), table)


def _read_deduplicated_edits(
    inputs: Inputs, files_per_batch: int, *columns: str
) -> DataFrame:
    edits = inputs.stream("footprint_edits", files_per_batch).selectExpr(
        "edit_id", *columns
    )
    return collapse_duplicates(edits).dropDuplicates(["edit_id"])
