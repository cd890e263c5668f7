"""Test the selection of representative texts from groups of near-duplicates."""

from collections import Counter

from skyvet.llm.near_copies import deduplicate_texts
from skyvet.sources.tables import create_local_table
from tests.llm.made_up import documents, sorted_rows, make_prose

NEAR_DUPLICATES = [(doc_id, f"{make_prose(0, 300)} {doc_id}") for doc_id in range(100)]


def collect_representatives(spark, rows, label_rows=(), partitions=3):
    labels_df = create_local_table(spark, list(label_rows), "doc_id long, label int")
    return deduplicate_texts(documents(spark, rows, partitions), labels_df).collect()


def test_keeps_one_text_per_group_and_label_regardless_of_partitioning(spark):
    label_rows = [(1, 1), (2, 1), (3, 0), (4, 0)]
    deduped = collect_representatives(spark, NEAR_DUPLICATES, label_rows)
    assert Counter(row.label for row in deduped) == {0: 1, 1: 1}
    assert sorted_rows(deduped) == sorted_rows(
        collect_representatives(spark, NEAR_DUPLICATES[::-1], label_rows, partitions=1)
    )


def test_keeps_short_and_partially_overlapping_texts(spark):
    rows = [
        (doc_id, f"{make_prose(1, 40)} {make_prose(doc_id, 80)}")
        for doc_id in range(100, 300)
    ]
    rows += [(300, "one"), (301, "two"), (None, "two words")]
    assert len(collect_representatives(spark, rows + NEAR_DUPLICATES)) == len(rows) + 1


def test_treats_null_and_blank_texts_as_duplicates(spark):
    assert (
        len(collect_representatives(spark, [(1, None), (2, ""), (3, " "), (4, "\n")]))
        == 1
    )
