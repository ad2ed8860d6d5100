import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from landfall.llm.pieces import decode
from landfall.llm.queries import load_production_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    keeps_clashing_columns,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(1, 55)


def corpus(spark, texts):
    metadata_cols = {"lang": F.lit(None).cast("string"), "source": F.lit("s")}
    df = documents(spark, texts).withColumns(metadata_cols)
    return with_conflicting_columns(
        df.withColumn("n_chars", F.length("text").cast("long")), "ids"
    )


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = documents(spark, [BENCHMARK_ITEM, None]).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_resumes_after_failure(
    spark, folder, out, monkeypatch
):
    clean_text = generate_text(2, 90)
    item_prefix = generate_text(3, 60)
    email_prefix = generate_text(4, 60)
    long_text = generate_text(5, 100_000)
    # The email address is synthetic test data.
    pii_text = f"{email_prefix} a@example.org"
    texts = [
        clean_text,
        apply_random_edits(clean_text, 1, 1),
        f"{item_prefix} {BENCHMARK_ITEM} end",
        BENCHMARK_ITEM,
        pii_text,
        long_text,
    ]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, clean_text)]
    corpus(spark, rows).write.parquet(f"{folder}/documents.parquet")

    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn("text", F.raise_error(F.lit("stopped")).cast("string"))

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:3], (stages[3][0], failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, folder, out)
    fail_on_rerun_stages = [(name, failing_stage) for name, _ in stages[:3]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", fail_on_rerun_stages + stages[3:])
    result_df = corpus_pipeline.run(spark, folder, out)

    expected = {
        0: clean_text,
        2: f"{item_prefix} [REMOVED] end",
        4: f"{email_prefix} [EMAIL]",
        5: long_text,
    }
    decoded_df = result_df.select(
        "doc_id", decode("ids", load_production_tokenizer()), "n_chars"
    )
    assert collect_by_id(decoded_df) == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }
    assert result_df.where("n_tokens = size(ids)").count() == len(expected)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    input_df = corpus(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, generate_text(2, 60))]
    )
    result_df = stage(spark, input_df, folder)
    result_rows = result_df.collect()
    assert len(result_rows) == 1 + (name != "quality_rules") * len(EDGE_CASE_TEXTS)
    assert all(map(keeps_clashing_columns, result_rows))
    if name != "sentence_pieces":
        assert result_df.dtypes == input_df.dtypes and set(result_rows) <= set(
            input_df.collect()
        )
    assert stage(spark, corpus(spark, []), folder).collect() == []
