import random
import shutil
from collections import Counter

import pytest

import corpus_pipeline
from gridshare.llm.jobs import MIX_TARGETS
from gridshare.llm.token_shards import read_documents
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, documents, random_text, words

JUNK = range(1000, 1060)
COPIES = range(2000, 2020)
LEAKS = range(3000, 3005)
LONG = 4000


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a synthetic four-language corpus with low-quality text, duplicates and benchmark contamination."""
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    vocabularies = [
        SYLLABLES[4 * lang_index : 4 * lang_index + 4] for lang_index in range(4)
    ]
    rows = [
        (doc_id, random_text(rng, 80, vocabularies[doc_id % 4]))
        for doc_id in range(400)
    ]
    benchmark_text = random_text(rng, 20)
    rows += [(doc_id, "### ".join(words(rng, 80))) for doc_id in JUNK]
    rows += [
        (doc_id, rows[doc_id % 4][1].replace(" ", "  ", doc_id % 3))
        for doc_id in COPIES
    ]
    rows += [
        (doc_id, f"{random_text(rng, 60, vocabularies[0])} {benchmark_text}")
        for doc_id in LEAKS
    ]
    rows.append((LONG, random_text(rng, 20_000, vocabularies[0])))
    lang_expr = (
        f"if(doc_id < 9000, array{tuple(MIX_TARGETS)}[int(doc_id % 4)], NULL) AS lang"
    )
    labels = [(doc_id, int(doc_id not in JUNK)) for doc_id in (*range(200), *JUNK[:40])]
    tables = {
        "documents": documents(spark, rows + EDGE_CASE_ROWS).selectExpr("*", lang_expr),
        "labels": spark.createDataFrame(
            [*labels, (None, 1), (9004, None)], "doc_id long, quality int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, benchmark_text), (2, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/full/{name}.parquet")
        df.limit(0).write.parquet(f"{corpus_dir}/empty/{name}.parquet")
    return corpus_dir


def test_each_stage_removes_expected_documents(spark, corpus, tmp_path):
    result_df = corpus_pipeline.run(spark, f"{corpus}/full", str(tmp_path))
    paths = [
        f"{corpus}/full/documents.parquet",
        *(f"{tmp_path}/stages/{name}" for name, _ in corpus_pipeline.STAGES[:-1]),
    ]
    tables = [spark.read.parquet(path) for path in paths]
    assert all(df.dtypes == tables[0].dtypes for df in tables)
    raw, filtered, deduped, decontaminated, mixed = (
        Counter(map(tuple, df.collect())) for df in tables
    )
    removed_ids = [
        {row[0] for row in before - after}
        for before, after in (
            (raw, filtered),
            (filtered, deduped),
            (deduped, decontaminated),
        )
    ]
    edge_case_ids = {doc_id for doc_id, _ in EDGE_CASE_ROWS}
    assert [ids - edge_case_ids for ids in removed_ids] == [
        set(JUNK),
        set(COPIES),
        set(LEAKS),
    ]

    assert all(count == raw[row] for row, count in filtered.items()) and set(
        deduped.values()
    ) == {1}
    assert (
        sum(not (row[1] or "").strip() for row in deduped) <= 1
        and not removed_ids[2] & edge_case_ids
    )
    assert LONG in {row[0] for row in decontaminated} and set(mixed) < set(
        decontaminated
    )
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(
        row[0] for row in mixed.elements()
    )
    assert read_documents(spark, f"{tmp_path}/token_stream").count() == mixed.total()


def test_failed_run_resumes_and_rejects_changed_inputs(
    spark, corpus, tmp_path, monkeypatch
):
    input_dir = shutil.copytree(corpus / "full", tmp_path / "in")
    output_dir = f"{tmp_path}/out"
    calls = []

    def first_stage(spark, docs, _):
        calls.append("first")
        return docs.filter("doc_id < 20")

    def second_stage(spark, docs, _):
        calls.append("second")
        return docs.filter(
            "doc_id < 10"
            if calls.count("second") > 1
            else "raise_error('stopped') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", first_stage), ("second", second_stage), corpus_pipeline.STAGES[-1]],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, str(input_dir), output_dir)
    assert [
        corpus_pipeline.run(spark, str(input_dir), output_dir).count() for _ in range(2)
    ] == [10, 10]
    assert calls == ["first", "second", "second"]
    spark.sql("SELECT 3L AS item_id, 'new' AS text").write.mode("append").parquet(
        f"{input_dir}/benchmark.parquet"
    )
    with pytest.raises(ValueError, match="benchmark changed"):
        corpus_pipeline.run(spark, str(input_dir), output_dir)


def test_empty_inputs_produce_empty_output(spark, corpus):
    assert corpus_pipeline.run(spark, f"{corpus}/empty").collect() == []
