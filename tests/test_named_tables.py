"""Tests for creating, auditing and dropping the catalog's named tables."""

import uuid

import pytest
from jewelcase.sources.named_tables import VIEW_NAME, NamedCatalog
from tests.support.frames import assert_same_rows, collect_rows


@pytest.fixture
def named(awkward, tmp_path) -> NamedCatalog:
    catalog = NamedCatalog(awkward.spark, f"shop_{uuid.uuid4().hex}")
    catalog.create(str(tmp_path / "tables"))
    catalog.fill(awkward.catalog())
    return catalog


def test_view_reflects_inserts_and_audit_reports_constraint_violations(spark, named):
    spark.sql(
        f"INSERT INTO {named.namespace}.disc VALUES ('E1', 0), ('E1', 1), ('NO SUCH CD', 1)"
    )

    assert named[VIEW_NAME].where("asin = 'E1'").first().disccnt == 3
    assert_same_rows(
        named.audit_rules()
        .where("violations > 0")
        .select("rule_name", "definition", "violations"),
        [
            ("check_disc_number", "CHECK (number >= 1)", 1),
            ("pkey_disc", "PRIMARY KEY (cd_asin, number)", 1),
            (
                "fkey_cd",
                "FOREIGN KEY (cd_asin) REFERENCES cd (asin) ON DELETE CASCADE",
                1,
            ),
        ],
    )


def test_drop_deletes_data_and_preserves_unrelated_tables(
    spark, named, awkward, tmp_path
):
    spark.range(3).write.saveAsTable(f"{named.namespace}.other")
    view_row_count = named[VIEW_NAME].count()

    assert sorted(collect_rows(named.drop())) == [
        (1, VIEW_NAME, "view", view_row_count, False),
        (2, "track", "table", awkward["track"].count(), False),
        (3, "disc", "table", awkward["disc"].count(), False),
        (4, "cd", "table", awkward["cd"].count(), False),
    ]
    assert [path.name for path in (tmp_path / "tables").iterdir()] == ["other"]
    assert named["other"].count() == 3


def test_drop_completes_partial_teardown(spark, named):
    spark.sql(f"DROP TABLE {named.namespace}.disc")
    assert [row.rows_before > 0 for row in sorted(named.drop().collect())] == [
        False,
        True,
    ] * 2
    assert {row[3:] for row in collect_rows(named.drop())} == {(0, False)}
    assert NamedCatalog(spark, "never_created").drop().count() == 4


def test_rejects_invalid_namespace_identifier(spark):
    with pytest.raises(ValueError):
        NamedCatalog(spark, "shop; DROP TABLE cd")
