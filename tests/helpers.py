"""Test helpers for inspecting results and query plans, and for injecting failures."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from deskmart.operators.skew import SAMPLE_FRACTION_KEY
from deskmart.sources.literal import create_literal_df
from deskmart.storage.scratch import checkpoint_rows
from deskmart.storage.sizes import SMALL_INPUT_BYTES_KEY

# Treat every input as large and sample all rows for hot keys, so the operators behave as they do on a cluster.
LARGE_INPUT_CONF = {
    SMALL_INPUT_BYTES_KEY: "-1",
    SAMPLE_FRACTION_KEY: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_file_backed_df(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame from the rows that is backed by files, like all production inputs."""
    return checkpoint_rows(create_literal_df(spark, rows, ddl))


def collect_by_key(df: DataFrame, key: str) -> dict[object, Row]:
    """Collect the rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, keeping duplicates."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. ``explain`` only prints to stdout, which cannot be captured per thread."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def recorded_plans() -> Iterator[dict[SparkSession, list[str]]]:
    """Record the plan of every write and checkpoint in the block, by session. Each stream has its own session."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet
    original_checkpoint = ClassicDataFrame.checkpoint

    def recording_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        plans[writer._df.sparkSession].append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def recording_checkpoint(df: DataFrame) -> DataFrame:
        plans[df.sparkSession].append(get_physical_plan(df))
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", recording_write)
        patch.setattr(ClassicDataFrame, "checkpoint", recording_checkpoint)
        yield plans


@contextmanager
def rows_reaching(owner: object, function: str) -> Iterator[list[int]]:
    """Record the row count of the first DataFrame argument for each call to ``function`` in the block."""
    row_counts = []
    original = getattr(owner, function)

    def counting_wrapper(*args: object) -> object:
        row_counts.append(
            next(arg for arg in args if isinstance(arg, DataFrame)).count()
        )
        return original(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, function, counting_wrapper)
        yield row_counts


@contextmanager
def stopped_at_write(table: str, number: int, after: bool = False) -> Iterator[None]:
    """Inject a failure just before (or ``after``) the ``number``-th write to a table and expect the block to raise."""
    original_write = DataFrameWriter.parquet
    write_counter = count(1)

    def failing_write(writer: DataFrameWriter, path: str, **kwargs: object) -> None:
        should_fail = f"/{table}/" in path and next(write_counter) == number
        if after or not should_fail:
            original_write(writer, path, **kwargs)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(DataFrameWriter, "parquet", failing_write)
        yield
