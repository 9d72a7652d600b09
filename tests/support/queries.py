"""Discover the built-in queries and check results against reference SQL or the reference model."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from jewelcase import plans
from tests.support.frames import assert_matches_sql, assert_same_rows
from tests.support.model import Model, model_of

MODULES = [
    importlib.import_module(module_info.name)
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
]
QUERIES: dict[str, Callable] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and "data_dir" in inspect.signature(function).parameters
}


def get_reference_sql(query_name: str) -> str | None:
    return getattr(
        inspect.getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None
    )


EXACT_QUERIES = [
    name for name in QUERIES if get_reference_sql(name) or hasattr(Model, name)
]


def assert_columns(query_name: str, result_df: DataFrame) -> None:
    """Callers depend on the names, types and order that ``result_columns.txt`` records."""
    expected_schemas = (
        Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    )
    assert (
        f"{query_name}: {', '.join(map(' '.join, result_df.dtypes))}"
        in expected_schemas
    )


def assert_result(query_name: str, result_df: DataFrame, data_dir: str) -> None:
    assert_columns(query_name, result_df)
    if sql := get_reference_sql(query_name):
        assert_matches_sql(result_df, sql, data_dir)
    else:
        assert_same_rows(result_df, getattr(model_of(data_dir), query_name)())
