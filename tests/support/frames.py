"""Build small DataFrames, and compare DataFrames and text output with expected rows."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jewelcase.sources.tables import SCHEMAS


def make_arrow_table(rows: Iterable[tuple], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), ddl), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    if isinstance(table, DataFrame):
        return [tuple(row) for row in table.collect()]
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order but counting duplicates."""
    actual_counts = Counter(collect_rows(actual_df))
    expected_counts = Counter(map(tuple, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {sorted(extra, key=str)[:3]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=str)[:3]}"
    )


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())


def read_text_output(output_dir: Path | str) -> str:
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(output_dir).glob("part-*"))
    )


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def record_plans(spark: SparkSession, monkeypatch) -> list[str]:
    """Record the physical plan of each later checkpoint, collect, count or Parquet/text write."""
    plans, df_class = [], type(spark.range(0))

    def wrap_action(action):
        def record_and_run(target, *args, **kwargs):
            df = target if isinstance(target, DataFrame) else target._df
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(target, *args, **kwargs)

        return record_and_run

    for cls, names in (
        (df_class, "checkpoint collect count"),
        (DataFrameWriter, "parquet text"),
    ):
        for name in names.split():
            monkeypatch.setattr(cls, name, wrap_action(getattr(cls, name)))
    return plans


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
