"""Test that retrying a task that failed after finishing its work does not change the results."""

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from starsift.llm import queries
from tests.support import assert_same_rows


def fail_first_attempts(monkeypatch, marker_dir):
    """Patch ``mapInArrow`` so partition 0's first attempt fails after producing all its output.

    Each injected failure leaves a marker file in ``marker_dir``.
    """
    original_map_in_arrow = DataFrame.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def run(batches):
            yield from func(batches)
            task_context = TaskContext.get()
            if task_context.partitionId() == task_context.attemptNumber() == 0:
                (marker_dir / str(task_context.stageId())).touch()
                raise OSError("a loss made up for the test")

        return original_map_in_arrow(df, run, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)


@pytest.mark.parametrize(
    "query",
    [
        queries.token_ids,
        queries.archived_pages,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.language_model_scores,
        queries.token_alignment,
    ],
)
def test_file_writes_and_corpus_counts_are_idempotent_on_task_retry(
    spark, tiny_folder, monkeypatch, tmp_path, query
):
    expected = query(spark, tiny_folder).collect()
    fail_first_attempts(monkeypatch, tmp_path)
    assert_same_rows(query(spark, tiny_folder), expected)
    assert expected and any(tmp_path.iterdir())
