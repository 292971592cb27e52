"""Named tables keep their comment and quality tier across overwrites."""

from __future__ import annotations

from brooklet.sources.catalog import ensure_database, table_metadata, write_table


def test_metadata_survives_overwrite(spark, tmp_path):
    ensure_database(spark, "catalog_test", str(tmp_path / "db"))
    rows = spark.createDataFrame([(1, "a"), (2, "it's")], "id int, name string")
    for _ in range(2):
        write_table(rows, "catalog_test.items", "Items with an apostrophe's comment", {"quality": "silver"})
        meta = table_metadata(spark, "catalog_test.items")
        assert meta["comment"] == "Items with an apostrophe's comment"
        assert meta["quality"] == "silver"
    assert sorted(tuple(r) for r in spark.table("catalog_test.items").collect()) == [(1, "a"), (2, "it's")]
