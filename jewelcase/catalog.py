"""Container for the three catalogue tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from jewelcase.schema import TABLES, Table


@dataclass(frozen=True)
class Catalog:
    """CDs, their discs and the tracks on those discs."""

    cd: DataFrame
    disc: DataFrame
    track: DataFrame

    @classmethod
    def build(cls, df_factory: Callable[[Table], DataFrame]) -> Catalog:
        return cls(*(df_factory(table) for table in TABLES))

    def __getitem__(self, table: Table) -> DataFrame:
        return getattr(self, table.name)

    def __iter__(self) -> Iterator[tuple[Table, DataFrame]]:
        """Yield each table definition with its DataFrame, parent tables first."""
        return ((table, self[table]) for table in TABLES)

    def map(self, transform: Callable[[DataFrame, Table], DataFrame]) -> Catalog:
        return Catalog.build(lambda table: transform(self[table], table))

    def by_name(self) -> dict[str, DataFrame]:
        return {table.name: df for table, df in self}
