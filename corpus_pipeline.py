"""Convert raw documents into training token IDs: quality filtering, deduplication, decontamination and mixing.

Every stage evaluates full texts of any length, accepts nulls in any column, passes other columns through regardless of
name, and returns no rows for empty input. Each stage documents how it handles null texts, ties and duplicate rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridshare.llm import decontamination, jobs, mixing, quality, simhash
from gridshare.llm.corpus import read_table
from gridshare.sources.fingerprints import delivery_fingerprints
from gridshare.sources.manifest import require_same_sources
from gridshare.sources.tables import Scratch, materialize, read_or_build

INPUT_TABLES = ("documents", "labels", "benchmark")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is scored as empty, a score of exactly 0.5 passes, and duplicate rows are kept or dropped together.
    """
    return quality.filter_by_quality(docs, jobs.train_quality_classifier(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each group of near duplicates.

    Null and blank texts form one group, and at most one copy of a duplicate row is kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words come from the benchmark.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    contamination_df = decontamination.detect_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, contamination_df)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that each domain gets its target share of the input token count.

    Null and empty texts are sampled at the rate given by the domain priors, and duplicate rows share one random draw.
    """
    _, sampling_rates = jobs.build_target_mix(docs, sf_dir)
    return mixing.resample(docs, sampling_rates)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token stream and return each document's position, length and checksum.

    A null or empty text produces only the end token. Duplicate rows are all written; ID ties are ordered by text hash.
    """
    return jobs.write_and_summarize_tokens(docs, output_dir)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_targets),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's summary of the written documents.

    Each stage's output is checkpointed as Parquet. With ``output_dir``, checkpoints are kept under ``stages`` next to
    the token stream, so an interrupted run resumes after its last completed stage; changed inputs are rejected. Without
    it, each is deleted once the next is written, and the stream goes to a new directory under ``spark.checkpoint.dir``.
    """
    *transform_stages, (_, write_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    if output_dir:
        tables = {
            f"{sf_dir}/{name}.parquet": read_table(spark, sf_dir, name)
            for name in INPUT_TABLES
        }
        require_same_sources(
            spark,
            output_dir,
            dict(zip(INPUT_TABLES, delivery_fingerprints(tables).values())),
        )
    with Scratch() as scratch:
        for name, stage in transform_stages:
            if output_dir:
                docs = read_or_build(
                    spark,
                    f"{output_dir}/stages/{name}",
                    partial(stage, spark, docs, sf_dir),
                )
            else:
                docs = scratch.replace(stage(spark, docs, sf_dir))
        return materialize(write_stage(spark, docs, sf_dir, output_dir))
