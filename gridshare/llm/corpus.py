"""Read corpus tables and build the keys used to join results back to their documents."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.operators.ordering import first_per_group

DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def doc_key() -> Column:
    """Build a join key that tolerates null or duplicate ids. Rows share a key only if both id and text match."""
    # Match the type of stored keys exactly, since a cast in the join would trigger a second shuffle.
    return F.struct("doc_id", F.xxhash64("text")).cast(DOC_KEY_TYPE)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_key`` and ``text``, so other input columns cannot collide with intermediate columns."""
    return docs.select(doc_key().alias("doc_key"), "text")


def wrap_docs(docs: DataFrame) -> DataFrame:
    """Return ``doc_key`` and the full row as a ``doc`` struct, which can be unpacked with ``select("doc.*")``."""
    return docs.select(doc_key().alias("doc_key"), F.struct("*").alias("doc"))


def wrap_distinct_docs(docs: DataFrame) -> DataFrame:
    """Apply ``wrap_docs`` and deduplicate by ``doc_key``."""
    return first_per_group(wrap_docs(docs), ["doc_key"], ["doc_key"])


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``doc`` and ``label`` from ``labels`` (``doc_id``, ``label``) by id hash.

    Null ids and labels are dropped. Duplicate ids resolve to the minimum label and one of their texts. The sampled
    labels are broadcast to avoid shuffling the remaining documents.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.select("doc_id", F.struct("*").alias("doc")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return first_per_group(examples, ["doc_id"], ["xxhash64(doc.text)"]).select(
        "doc", "label"
    )
