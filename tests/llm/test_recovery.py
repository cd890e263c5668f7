"""Test that results are unchanged by mid-task failures and executor loss."""

import pytest
from pyspark import TaskContext

from skyvet.llm import (
    language_model,
    packing,
    quality_rules,
    simhash,
    substrings,
    tables,
)
from skyvet.llm.tokenization import TokenizerFile
from tests.llm.made_up import EDGE_CASE_ROWS, documents, sorted_rows, make_prose

OPERATORS = {
    "packing": lambda docs: packing.pack_documents(
        docs, TokenizerFile.load("byte_bpe_50k.json"), sequence_length=8
    ),
    "quality_rules": lambda docs: quality_rules.apply_quality_rules(
        docs, quality_rules.fit_quality_rules(docs.filter("doc_id < 9"), docs)
    ),
    "backoff_scores": language_model.score_corpus,
    "near_duplicates": simhash.drop_near_duplicates,
    "repeated_passages": substrings.remove_repeated_passages,
}


def fail_first_attempt(docs):
    """Pass rows through unchanged, failing partition 0's first task attempt after it has emitted its rows."""

    def inject_failure(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 0
        ):
            raise ConnectionError("The executor is gone.")

    return docs.mapInArrow(inject_failure, docs.schema)


def simulate_executor_loss(spark):
    """Discard all shuffle outputs and cached blocks. In local mode they all belong to one executor."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_recovers_from_task_failure_and_executor_loss(
    spark, monkeypatch, name
):
    rows = [
        (
            doc_id,
            f"{make_prose(doc_id % 25, 120)} {make_prose(doc_id % 4, 20 * (doc_id % 3))}",
        )
        for doc_id in range(90)
    ]
    docs = documents(spark, [*rows, *EDGE_CASE_ROWS])
    expected = sorted_rows(OPERATORS[name](docs).collect())

    def with_executor_loss(func):
        def wrapper(*args):
            simulate_executor_loss(spark)
            return func(*args)

        return wrapper

    for func_name in ("scratch_path", "materialize"):
        monkeypatch.setattr(
            tables, func_name, with_executor_loss(getattr(tables, func_name))
        )
    result_df = OPERATORS[name](fail_first_attempt(docs))
    for _ in range(2):
        simulate_executor_loss(spark)
        assert sorted_rows(result_df.collect()) == expected
