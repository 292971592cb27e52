"""Account reports against SQL run by DuckDB, and the guarded per-row function."""

from __future__ import annotations

import pytest

from brooklet.functions.guarded import text_after_first_word
from brooklet.plans import accounts as A
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    (A.account_status_stats, A.ACCOUNT_STATUS_STATS_SQL),
    (A.status_balance_sql, A.STATUS_BALANCE_SQL),
    (A.account_adult_flag, A.ACCOUNT_ADULT_FLAG_SQL),
    (A.account_drop_nulls, A.ACCOUNT_DROP_NULLS_SQL),
    (A.account_fill_nulls, A.ACCOUNT_FILL_NULLS_SQL),
    (A.none_text_replace, A.NONE_TEXT_REPLACE_SQL),
    (A.account_label_concat, A.ACCOUNT_LABEL_CONCAT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, query, sql):
    assert_same_rows(query(spark, sf).collect(), duckdb_rows(sql, sf, ["account_rows"]))


def test_drop_nulls_also_drops_nan(spark):
    df = spark.createDataFrame(
        [(float("nan"), "u"), (1.0, "uu"), (None, None), (2.0, "None")], "x double, y string"
    )
    assert [tuple(r) for r in A.drop_incomplete(df).collect()] == [(1.0, "uu"), (2.0, "None")]


def test_replace_is_whole_cell_and_exact(spark):
    df = spark.createDataFrame(
        [("None",), ("none",), ("None ",), ("Mr None",), (None,)], "name string"
    )
    got = [r[0] for r in A.replace_text(df, "None", "Desconocido").collect()]
    assert got == ["Desconocido", "none", "None ", "Mr None", None]


def test_guarded_function(spark, sf):
    rows = {r["account_id"]: r for r in A.guarded_row_function(spark, sf).collect()}
    source = {r["account_id"]: r["name"] for r in A._accounts(spark, sf).collect()}
    assert rows.keys() == source.keys()
    for key, name in source.items():
        try:
            want = text_after_first_word(name)
        except ValueError:
            want = None
        got = rows[key]
        assert got["result"] == want
        assert (got["error"] is None) == (want is not None)


def test_text_after_first_word():
    assert text_after_first_word("  Ann  Lee Smith ") == "Lee Smith"
    for bad in (None, "None", "   ", "single"):
        with pytest.raises(ValueError):
            text_after_first_word(bad)
