"""Test the built-in corpus queries and the pipeline on the sample tables."""

import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyvet.llm import queries, queries_sql
from skyvet.llm.tables import store
from skyvet.llm.tokenization import TokenizerFile
from skyvet.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.made_up import EDGE_CASE_ROWS, documents, sorted_rows, make_prose

STAGES = dict(corpus_pipeline.STAGES)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table()


def test_repeated_passages_match_duckdb(spark, data_dir):
    assert_same_rows(
        queries.repeated_passages(spark, data_dir),
        run_sql(queries_sql.REPEATED_PASSAGES, data_dir),
    )


def test_base_quality_counts_match_duckdb(spark, data_dir):
    expected = run_sql(queries_sql.BASE_QUALITY_COUNTS, data_dir)
    assert_same_rows(
        queries.quality_verdicts(spark, data_dir).select(expected.column_names),
        expected,
    )


def test_training_labels_exclude_holdout_set(spark, data_dir):
    labelled_ids = [
        row.doc_id for row in read_table(spark, data_dir, "labels").collect()
    ]
    training_ids = [
        row.doc_id for row in queries.read_labels(spark, data_dir, "toxic").collect()
    ]
    assert sorted(training_ids) == sorted(
        doc_id for doc_id in labelled_ids if zlib.crc32(str(doc_id).encode()) % 5
    )


def test_each_stage_output_propagates_downstream(spark, data_dir, monkeypatch):
    stage_inputs = {}

    def make_spy_stage(name):
        def stage(spark, docs, tables_dir):
            stage_inputs[name] = {row.doc_id: row for row in docs.collect()}
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            return STAGES[name](spark, docs, tables_dir)

        return name, stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_spy_stage, STAGES)))
    pieces = corpus_pipeline.run(spark, data_dir).orderBy("start").collect()
    raw, classified, filtered, deduped, trimmed = stage_inputs.values()
    assert (
        raw.keys()
        > classified.keys()
        > filtered.keys()
        > deduped.keys()
        == trimmed.keys()
    )
    assert len({row.text for row in deduped.values()}) == len(deduped) > len(raw) / 2
    high_quality_rows = (
        read_table(spark, data_dir, "labels").filter("quality = 1").collect()
    )
    assert all(row.doc_id in classified for row in high_quality_rows)
    assert (
        0
        < sum(trimmed[doc_id].text != row.text for doc_id, row in deduped.items())
        < len(trimmed) / 3
    )
    assert all(row.n_chars == len(row.text) for row in trimmed.values())

    reference_tokenizer = TokenizerFile.load(queries.PACKING_TOKENIZER).library
    for doc_id, row in trimmed.items():
        ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        )
        assert reference_tokenizer.decode(ids[:-1].tolist()) == row.text


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name):
    extra_columns = {
        column: F.lit(column)
        for column in ("score", "kept", "label", "key", "row", "n_words", "open")
    }
    extra_columns["lang"] = F.lit(None).cast("string")
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, make_prose(1, 30_000))]).withColumns(
        extra_columns
    )
    result_df = store(STAGES[name](spark, docs, data_dir))
    if name == "packing":
        assert result_df.filter("start = 0").count() == len(EDGE_CASE_ROWS) + 1
    else:
        assert result_df.columns == docs.columns
        assert set(sorted_rows(result_df.drop("text").collect())) <= set(
            sorted_rows(docs.drop("text").collect())
        )
    assert STAGES[name](spark, docs.limit(0), data_dir).collect() == []
