"""Expose the CD catalogue to SQL users as tables and a view in the Spark catalog."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog
from jewelcase.operators import integrity
from jewelcase.operators.views import union_all
from jewelcase.schema import PRICE_TYPE, TABLES, Table
from jewelcase.scratch import materialize
from jewelcase.session import run_concurrently

VIEW_NAME = "cd_with_disccnt"
# Listed in drop order: dependent objects first.
OBJECT_TYPES = {
    VIEW_NAME: "view",
    **{table.name: "table" for table in reversed(TABLES)},
}
RULE_PREFIX = "rule."


@dataclass(frozen=True)
class NamedCatalog:
    """The tables ``cd``, ``disc`` and ``track`` and the view ``cd_with_disccnt`` in a namespace."""

    spark: SparkSession
    namespace: str

    def __post_init__(self) -> None:
        if not all(part.isidentifier() for part in self.namespace.split(".")):
            raise ValueError(f"{self.namespace!r} is not a plain namespace name")

    def create(self, location: str | None = None) -> None:
        """Create the namespace, tables and view if they do not exist.

        Parquet does not enforce constraints, so the rules are stored as table properties.
        """
        location_clause = f"LOCATION {_quote_sql_string(location)}" if location else ""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} {location_clause}"
        )
        for table in TABLES:
            properties = (
                f"'{RULE_PREFIX}{name}' = {_quote_sql_string(rule)}"
                for name, rule in _describe_rules(table)
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._name(table.name)} ({table.ddl}) "
                f"USING parquet TBLPROPERTIES ({', '.join(properties)})"
            )
        self.spark.sql(f"""CREATE VIEW IF NOT EXISTS {self._name(VIEW_NAME)} AS
                SELECT cd.*, discs.disccnt
                FROM {self._name("cd")} AS cd
                JOIN (
                    SELECT cd_asin, count(*) AS disccnt FROM {self._name("disc")} GROUP BY cd_asin
                ) AS discs ON discs.cd_asin = cd.asin""")

    def fill(self, catalog: Catalog) -> None:
        """Overwrite the tables with the rows of ``catalog``, so that reruns are idempotent."""
        writes = [
            partial(
                df.select(*table.columns).write.insertInto, self._name(table.name), True
            )
            for table, df in catalog
        ]
        run_concurrently(self.spark, writes)

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(self._name(name))

    def __contains__(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._name(name))

    def catalog(self) -> Catalog:
        return Catalog.build(lambda table: self[table.name])

    def describe(self) -> DataFrame:
        """Return one row per column of each object, with its data type and the object's row count."""
        description_dfs = []
        for name in OBJECT_TYPES:
            stack_args = ", ".join(
                f"{column_no}, '{column}', '{data_type}'"
                for column_no, (column, data_type) in enumerate(self[name].dtypes, 1)
            )
            stack_expr = f"stack({len(self[name].columns)}, {stack_args})"
            description_dfs.append(
                self._size(name).selectExpr(
                    "object_name",
                    "object_type",
                    f"{stack_expr} AS (column_no, column_name, data_type)",
                    "row_count",
                )
            )
        return union_all(*description_dfs)

    def audit_rules(self) -> DataFrame:
        """Return each rule stored in the table properties with its current violation count."""
        rules_df = union_all(
            *(
                self.spark.sql(f"SHOW TBLPROPERTIES {self._name(table.name)}")
                .where(F.col("key").startswith(RULE_PREFIX))
                .selectExpr(
                    f"'{table.name}' AS table_name",
                    f"substr(key, {len(RULE_PREFIX) + 1}) AS rule_name",
                    "value AS definition",
                )
                for table in TABLES
            )
        )
        join_keys = ["table_name", "rule_name"]
        counts_df = integrity.violations(self.catalog()).groupBy(*join_keys).count()
        return rules_df.join(
            counts_df.toDF(*join_keys, "violations"), join_keys, "left"
        ).fillna(0)

    def drop(self) -> DataFrame:
        """Drop the view and the tables, including their data, and return a report row for each.

        Missing objects are reported with 0 rows instead of raising, so a rerun completes a partial
        teardown. The namespace and any other objects in it are left intact.
        """
        readable_names = {name for name in OBJECT_TYPES if name in self}
        if not readable_names >= {"cd", "disc"}:
            readable_names.discard(VIEW_NAME)
        row_counts_df = materialize(
            union_all(*(self._size(n, n in readable_names) for n in OBJECT_TYPES))
        )
        for name, object_type in OBJECT_TYPES.items():
            self.spark.sql(f"DROP {object_type} IF EXISTS {self._name(name)}")
        name = F.col("object_name")
        return row_counts_df.select(
            F.array_position(F.lit(list(OBJECT_TYPES)), name)
            .cast("int")
            .alias("drop_no"),
            name,
            "object_type",
            F.col("row_count").alias("rows_before"),
            name.isin(
                [object_name for object_name in OBJECT_TYPES if object_name in self]
            ).alias("exists_after"),
        )

    def _size(self, name: str, is_readable: bool = True) -> DataFrame:
        df = self[name] if is_readable else self.spark.range(0)
        return df.selectExpr(
            f"'{name}' AS object_name",
            f"'{OBJECT_TYPES[name]}' AS object_type",
            "count(*) AS row_count",
        )

    def _name(self, name: str) -> str:
        return f"{self.namespace}.{name}"


def _describe_rules(table: Table) -> list[tuple[str, str]]:
    """Return a table's rules as (name, definition) pairs, named as in the integrity checks."""
    varchar_fields = [field for field in table.fields if field.max_length]
    price_fields = [field for field in table.fields if field.type == PRICE_TYPE]
    rules = {
        "not_null": ", ".join(f"{name} NOT NULL" for name in table.columns),
        "too_long": ", ".join(
            f"{field.name} VARCHAR({field.max_length})" for field in varchar_fields
        ),
        "out_of_range": ", ".join(
            f"{field.name} {PRICE_TYPE.upper()}" for field in price_fields
        ),
        f"pkey_{table.name}": f"PRIMARY KEY ({', '.join(table.primary_key)})",
        table.check.name: f"CHECK ({table.check.condition})",
    }
    if foreign_key := table.foreign_key:
        rules[foreign_key.name] = foreign_key.definition
    return [(name, rule) for name, rule in rules.items() if rule]


def _quote_sql_string(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
