"""Test that an interrupted corpus job resumes after its last completed stage."""

from pathlib import Path

import pytest

import corpus_pipeline
from skyvet.llm.stages import run_stages
from tests.llm.made_up import documents


def make_filter_stage(condition):
    return lambda spark, docs, folder: docs.filter(condition)


def never_called(spark, docs, folder):
    raise AssertionError("A finished stage ran again.")


@pytest.fixture
def tables(spark, tmp_path):
    documents(spark, [(doc_id, "text") for doc_id in range(12)]).write.parquet(
        f"{tmp_path}/tables/documents.parquet"
    )
    return f"{tmp_path}/tables"


def test_interrupted_job_resumes_and_ignores_partial_output(spark, tables, tmp_path):
    output_dir = f"{tmp_path}/output"
    failing_stage = make_filter_stage("assert_true(doc_id < 10, 'disk full') IS NULL")
    with pytest.raises(Exception, match="disk full"):
        run_stages(
            spark,
            [("even", make_filter_stage("doc_id % 2 = 0")), ("small", failing_stage)],
            tables,
            output_dir,
        )

    results = run_stages(
        spark,
        [("even", never_called), ("small", make_filter_stage("doc_id < 5"))],
        tables,
        output_dir,
    )
    assert [(result.name, result.rows, result.reused) for result in results] == [
        ("even", 6, True),
        ("small", 3, False),
    ]
    assert sorted(
        row.doc_id for row in spark.read.parquet(results[-1].path).collect()
    ) == [0, 2, 4]

    Path(output_dir, "1-even/run-000001/_SUCCESS").unlink()
    (last_result,) = run_stages(
        spark, [("even", never_called), ("small", never_called)], tables, output_dir
    )
    assert (last_result.name, last_result.rows, last_result.reused) == (
        "small",
        3,
        True,
    )


def test_rejects_output_dir_of_another_job(spark, tables, data_dir, tmp_path):
    output_dir = f"{tmp_path}/output"
    assert (
        run_stages(spark, [("none", make_filter_stage("false"))], tables, output_dir)[
            0
        ].rows
        == 0
    )
    assert run_stages(spark, [("none", never_called)], tables, output_dir)[0].rows == 0
    for stage_name, input_dir in [("other", tables), ("none", data_dir)]:
        with pytest.raises(ValueError, match="left untouched"):
            run_stages(spark, [(stage_name, never_called)], input_dir, output_dir)


def test_cli_builds_padded_sequences(spark, data_dir, tmp_path, capsys):
    corpus_pipeline.main([f"--tables={data_dir}", f"--output={tmp_path}"])
    *_, cleaned_df, sequences_df = (
        spark.read.parquet(line.split()[-1])
        for line in capsys.readouterr().out.splitlines()
    )
    rows = sequences_df.collect()
    assert {len(row.ids) for row in rows} == {4 * 1024}
    assert sum(row.n_tokens for row in rows) > 0.98 * 1024 * len(rows)
    assert {piece.doc_id for row in rows for piece in row.pieces} == {
        row.doc_id for row in cleaned_df.collect()
    }
