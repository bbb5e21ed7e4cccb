"""Job entry points that run each corpus operator on a directory of tables with production settings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.llm import (
    chat,
    decontamination,
    line_dedup,
    mixing,
    personal_data,
    quality,
    simhash,
    token_shards,
)
from gridshare.llm.corpus import (
    select_keyed_texts,
    sample_labelled_docs,
    read_table,
    get_tokenizer_path,
)
from gridshare.llm.divergence import compute_source_divergence
from gridshare.llm.html_text import extract_article_text
from gridshare.llm.licenses import scan_licenses
from gridshare.llm.neighbours import search_nearest_neighbours
from gridshare.llm.personal_data_rules import BASE_KINDS
from gridshare.llm.repair import repair_conversations
from gridshare.sources.files import output_folder

# Hold out a third of the labels from training so they can be used to measure accuracy.
HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"

# Training mix: target proportions by language, token budget relative to the corpus, and maximum rate per document.
MIX_TARGETS = {"en": 0.46, "de": 0.2, "fr": 0.2, "es": 0.14}
MIX_BUDGET = 1.0
MIX_MAX_RATE = 4.0
MIX_MAX_EXAMPLES = 12_000

STREAM_TOKENIZER = "word_bpe_49k.json"
STREAM_END_ID = 1
CHAT_TOKENIZER = "byte_bpe_multi_50k.tiktoken"


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text and its length in code points, dropping menus, ads, comments and markup."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_article_text("html").alias("text")
    )
    return pages.selectExpr("*", "bigint(length(text)) AS n_chars")


def find_nearest_neighbours(
    spark: SparkSession, data_dir: str, query_stride: int = 50, k: int = 5
) -> DataFrame:
    """Find the top ``k`` neighbours by cosine similarity for embeddings whose ID is a multiple of ``query_stride``."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours = search_nearest_neighbours(
        vectors, vectors.filter(f"vec_id % {query_stride} = 0"), k
    )
    return neighbours.sortWithinPartitions("query_id", "rank")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    score = train_quality_classifier(docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), score.alias("score")
    )
    return scored.selectExpr("*", "int(score >= 0.5) AS predicted")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap the benchmark and a digest of the matched item IDs."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.detect_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def mix_domains(
    spark: SparkSession,
    data_dir: str,
    targets: Mapping[str, float] = MIX_TARGETS,
    budget: float = MIX_BUDGET,
    max_rate: float = MIX_MAX_RATE,
    max_examples: int = MIX_MAX_EXAMPLES,
) -> DataFrame:
    """Compute each document's token count, domain posteriors, sampling rate and copy count for the target mix.

    The mix has ``budget`` times the corpus token count, with at most ``max_rate`` copies of a document. The domain
    model is trained on up to ``max_examples`` labelled documents; a domain with no examples gets a posterior of 0.
    """
    docs = read_table(spark, data_dir, "documents")
    model, rates = build_target_mix(
        docs, data_dir, targets, budget, max_rate, max_examples
    )
    doc_rates = select_keyed_texts(docs).select("doc_key").join(rates, "doc_key")
    top_domain_position = F.expr(
        "int(array_position(posteriors, array_max(posteriors)))"
    )
    posteriors = {
        domain: F.col("posteriors")[index] for index, domain in enumerate(model.domains)
    }
    return doc_rates.select(
        "doc_key.doc_id",
        "n_tokens",
        F.element_at(F.lit(model.domains), top_domain_position).alias("domain"),
        *(
            posteriors.get(domain, F.lit(0.0)).alias(f"p_{domain}")
            for domain in sorted(targets)
        ),
        "rate",
        "copies",
    )


def report_mix(
    spark: SparkSession,
    data_dir: str,
    targets: Mapping[str, float] = MIX_TARGETS,
    budget: float = MIX_BUDGET,
    max_rate: float = MIX_MAX_RATE,
    max_examples: int = MIX_MAX_EXAMPLES,
) -> DataFrame:
    """Report each domain's token count before and after ``mix_domains``, and whether its target is feasible."""
    docs = read_table(spark, data_dir, "documents")
    model, rates = build_target_mix(
        docs, data_dir, targets, budget, max_rate, max_examples
    )
    return mixing.build_mix_report(rates, model, targets)


def write_token_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token IDs, then read back each document's offset, length and checksum."""
    return write_and_summarize_tokens(
        read_table(spark, data_dir, "documents"), output_dir
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum ID in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the base spans."""
    docs = read_table(spark, data_dir, "documents")
    spans_by_doc = personal_data.collect_spans_by_doc(
        docs, personal_data.detect_pii_spans(docs)
    )
    spans_sql_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return spans_by_doc.selectExpr(
        "doc_id", "spans", "filter(spans, span -> span.is_base) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({spans_sql_template.format('base')}, 256) AS base_sha256",
        f"{spans_sql_template.format('spans')} AS spans",
    )


def format_conversations(
    spark: SparkSession, data_dir: str, max_tokens: int = 2048
) -> DataFrame:
    """Convert conversations to training windows with loss masks."""
    turns = read_table(spark, data_dir, "conversations")
    return chat.build_training_windows(
        turns, get_tokenizer_path(CHAT_TOKENIZER), max_tokens
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and report how many were dropped from each document."""
    return line_dedup.drop_duplicate_lines(read_table(spark, data_dir, "documents"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and confidence score, with the count and offsets of base phrase matches."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.selectExpr(
        "*", "filter(detections, found -> found.kind = 'base') AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def repair_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop blank and duplicate turns from each conversation, and apply the fewest edits that make roles alternate."""
    return repair_conversations(read_table(spark, data_dir, "conversations")).turns


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's term distribution divergence from others in its language, and its overrepresented terms."""
    return compute_source_divergence(read_table(spark, data_dir, "documents"))


def train_quality_classifier(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on ``docs``, excluding held-out labels."""
    train_labels = read_table(docs.sparkSession, data_dir, "labels").filter(
        f"NOT ({HELD_OUT})"
    )
    return quality.fit_quality_model(
        docs, train_labels.selectExpr("doc_id", "quality AS label")
    )


def build_target_mix(
    docs: DataFrame,
    data_dir: str,
    targets: Mapping[str, float] = MIX_TARGETS,
    budget: float = MIX_BUDGET,
    max_rate: float = MIX_MAX_RATE,
    max_examples: int = MIX_MAX_EXAMPLES,
) -> tuple[mixing.DomainModel, DataFrame]:
    """Fit the domain model and compute sampling rates for ``docs``. ``lang`` is only trusted for labelled documents."""
    labelled_ids = read_table(docs.sparkSession, data_dir, "labels").selectExpr(
        "doc_id", "true AS label"
    )
    sample = sample_labelled_docs(
        docs.select("doc_id", "text", "lang"), labelled_ids, max_examples
    )
    model = mixing.fit_domain_model(
        sample.selectExpr("doc.text", "doc.lang AS domain"), list(targets)
    )
    return model, mixing.compute_mixing_rates(docs, model, targets, budget, max_rate)


def write_and_summarize_tokens(
    docs: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` to ``token_stream`` in the output directory and summarize each document's stored token IDs."""
    path = f"{output_folder(docs.sparkSession, output_dir)}/token_stream"
    token_shards.write_token_stream(
        docs, path, get_tokenizer_path(STREAM_TOKENIZER), STREAM_END_ID
    )
    stored_docs = token_shards.read_documents(docs.sparkSession, path)
    return stored_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
