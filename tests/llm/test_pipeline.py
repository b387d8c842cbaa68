"""End-to-end pipeline tests on a small corpus with one test case per stage."""

import numpy as np
import pytest

import corpus_pipeline
from starsift.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import write_parquet_file

LANGUAGES = (["en"] * 4 + ["de", "fr", "es"]) * 20
CLEAN_DOCS = [
    (i, generate_text(i, 60 + i, lang), lang) for i, lang in enumerate(LANGUAGES)
]
# The toxic and uppercase documents are synthetic test data.
TOXIC_DOCS = [
    (200 + i, f"{generate_text(200 + i, 90)} you nincompoop", "en") for i in range(16)
]
UPPERCASE_DOC = (300, generate_text(300, 200).upper(), "en")
NEAR_DUPLICATE_DOC = (301, CLEAN_DOCS[70][1] + " and more", "en")
CONTAMINATED_DOC = (302, f"{generate_text(302, 100)} {generate_text('exam', 20)}", "en")
EDGE_CASE_DOCS = [row for row in make_edge_case_documents() if row[0] != 9006] + [
    (9006, generate_text("long", 3000), "en")
]
ROWS = [
    *CLEAN_DOCS,
    *TOXIC_DOCS,
    UPPERCASE_DOC,
    NEAR_DUPLICATE_DOC,
    CONTAMINATED_DOC,
    *EDGE_CASE_DOCS,
]


def data_folder(path, rows):
    write_parquet_file(path / "documents.parquet", rows, DOCUMENTS_SCHEMA)
    write_parquet_file(
        path / "benchmark.parquet",
        [(1, generate_text("exam", 30))],
        "item_id bigint, text string",
    )
    labels = [
        (row[0], 1, int(row in TOXIC_DOCS)) for row in CLEAN_DOCS[:70] + TOXIC_DOCS[:10]
    ] + [(None,)]
    write_parquet_file(
        path / "labels.parquet", labels, "doc_id bigint, quality int, toxic int"
    )
    return str(path)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    folder, docs, ids_by_stage = data_folder(tmp_path, ROWS), documents(spark, ROWS), {}
    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        ids_by_stage[name] = [row.doc_id for row in docs.collect()]

    rejected = {row[0] for row in ROWS} - set(ids_by_stage["quality_rules"])
    assert rejected == {UPPERCASE_DOC[0], 9001, 9002, 9003, 9004, 9005, 9007, 9008}
    assert set(ids_by_stage["quality_rules"]) - set(ids_by_stage["near_dedup"]) == {
        NEAR_DUPLICATE_DOC[0]
    }
    assert ids_by_stage["near_dedup"].count(9009) == 1
    assert set(ids_by_stage["near_dedup"]) - set(ids_by_stage["decontamination"]) == {
        CONTAMINATED_DOC[0]
    }
    assert len(ids_by_stage["mixing"]) / len(
        ids_by_stage["decontamination"]
    ) == pytest.approx(0.7, abs=0.1)
    assert not set(ids_by_stage["mixing"]) & {row[0] for row in TOXIC_DOCS}

    output_rows = sorted(
        final_stage(spark, docs, folder).collect(), key=lambda row: row.start
    )
    assert sorted(str(row.doc_id) for row in output_rows) == sorted(
        map(str, ids_by_stage["mixing"])
    )
    end_offsets = np.cumsum([row.n_tokens for row in output_rows]).tolist()
    assert [row.start for row in output_rows] == [0, *end_offsets[:-1]]


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, data_folder(tmp_path, []))
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
