from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickloom.llm.jobs import read_table
from clickloom.storage import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpora import create_documents_df, replace_random_words, generate_text

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_transforms_previous_stage_output(spark, samples):
    folder = str(samples / "sf0.01")
    documents_df = original_df = read_table(spark, folder, "documents")
    texts_by_stage = [dict(documents_df.select("doc_id", "text").collect())]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, folder), name)
        assert (
            documents_df.dtypes == original_df.dtypes
            and documents_df.where("n_chars != char_length(text)").isEmpty()
        )
        texts_by_stage.append(dict(documents_df.select("doc_id", "text").collect()))
    raw, high_quality, non_toxic, deduplicated, cleaned = texts_by_stage
    assert (
        raw.items() > high_quality.items() > non_toxic.items() > deduplicated.items()
        and deduplicated.keys() >= cleaned.keys()
    )

    labels = read_table(spark, folder, "labels").collect()
    acceptable_ids = {
        row.doc_id
        for row in labels
        if row.quality and not row.toxic and len(raw[row.doc_id].split()) >= 50
    }
    unwanted_ids = {row.doc_id for row in labels if row.toxic or not row.quality}
    assert len(acceptable_ids & non_toxic.keys()) > 0.95 * len(acceptable_ids) and len(
        unwanted_ids & non_toxic.keys()
    ) < 0.15 * len(unwanted_ids)
    assert len(set(deduplicated.values())) == len(deduplicated)
    assert sum(map(len, cleaned.values())) < sum(map(len, deduplicated.values()))
    assert_same_rows(
        corpus_pipeline.run(spark, folder),
        STAGES["packing"](spark, documents_df, folder),
    )


def test_drops_near_duplicates_and_keeps_first_occurrence_of_passages(spark):
    text = generate_text(1, 200)
    passage = generate_text(2, 60)
    unique_text = generate_text(3, 100).upper()
    rows = [
        (4, text),
        (2, replace_random_words(text, 0, 2)),
        (9, text),
        (5, f"{generate_text(4, 99)} {passage}"),
        (7, f"{unique_text}:{passage}"),
    ]
    deduplicated_df = STAGES["near_duplicates"](
        spark, create_documents_df(spark, [*rows, (8, passage)]), ""
    )
    cleaned_df = STAGES["repeated_passages"](spark, deduplicated_df, "")
    assert_same_rows(cleaned_df, [rows[1], rows[3], (7, f"{unique_text}:")])


@pytest.mark.parametrize("name", STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, samples, odd_documents, name
):
    documents_df = odd_documents.withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.lit(None).cast("long")}
    )
    result_df, empty_result_df = (
        STAGES[name](spark, df, str(samples / "sf0.001"))
        for df in (documents_df, documents_df.limit(0))
    )
    rows = result_df.collect()
    assert (
        empty_result_df.collect() == [] and empty_result_df.dtypes == result_df.dtypes
    )
    assert ({2, 3} <= {row.doc_id for row in rows}) == (name != "quality_rules")
    if name != "packing":
        assert result_df.dtypes == documents_df.dtypes and set(rows) <= set(
            documents_df.collect()
        )
