"""Tests that intermediate results are deleted from scratch storage once no longer needed."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from meterledger.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    temporary_results,
)
from tests.samples import collect_sorted_tuples


def storage_dir_exists(df: DataFrame) -> bool:
    return Path(urlparse(df.inputFiles()[0]).path).parent.exists()


def test_materialize_with_cleanup_deletes_only_intermediate_results(spark):
    input_df = materialize(spark.range(4))
    intermediate_dfs = []

    def build_result() -> DataFrame:
        intermediate_dfs.append(materialize(input_df.filter("id > 0")))
        intermediate_dfs.append(
            materialize_with_cleanup(lambda: intermediate_dfs[0].filter("id > 1"))
        )
        return intermediate_dfs[1].filter("id > 2")

    assert collect_sorted_tuples(materialize_with_cleanup(build_result)) == [(3,)]
    assert [storage_dir_exists(df) for df in (input_df, *intermediate_dfs)] == [
        True,
        False,
        False,
    ]


def test_temporary_results_cleans_up_on_exception(spark):
    with pytest.raises(InterruptedError), temporary_results():
        temp_df = materialize(spark.range(1))
        raise InterruptedError
    assert not storage_dir_exists(temp_df) and storage_dir_exists(
        materialize(spark.range(1))
    )


def test_temporary_results_preserves_results_from_other_threads(spark):
    with ThreadPoolExecutor(1) as pool, temporary_results():
        other_thread_df = pool.submit(materialize, spark.range(1)).result()
    assert storage_dir_exists(other_thread_df)
