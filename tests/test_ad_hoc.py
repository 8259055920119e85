"""Test that ad hoc SQL can access only the three core tables."""

import pytest

from closeout.reports.ad_hoc import QueryNotAllowedError, run_parameterized_query
from tests.support.tables import to_tuples

SET_PROPERTY = "('java.lang.System', 'setProperty', 'closeout.intruder', 'yes')"


@pytest.fixture(scope="module")
def other_objects(spark):
    spark.range(1).write.saveAsTable("salaries")
    spark.range(1).createTempView("scratch_view")
    spark.range(1).createGlobalTempView("shared_view")
    yield
    spark.sql("DROP TABLE salaries")
    spark.catalog.dropTempView("scratch_view")
    spark.catalog.dropGlobalTempView("shared_view")


@pytest.mark.parametrize(
    "sql",
    [
        *(
            f"SELECT {function}{SET_PROPERTY}"
            for function in ("java_method", "REFLECT", "`try_reflect`")
        ),
        f"SELECT IDENTIFIER('ref' || 'lect'){SET_PROPERTY}",
        "SELECT * FROM parquet.`FOLDER/purchaseorders.parquet`",
        "SELECT * FROM purchaseorders WHERE EXISTS (SELECT 1 FROM salaries)",
        "WITH hidden AS (SELECT * FROM default.salaries) SELECT (SELECT max(id) FROM hidden)",
        "SELECT * FROM IDENTIFIER(:name)",
        "SELECT * FROM scratch_view",
        "SELECT * FROM global_temp.shared_view",
        "SELECT TRANSFORM(ponumber) USING 'cat' FROM purchaseorders",
    ],
)
def test_rejects_other_data_sources_and_code_execution(
    spark, shop_dir, other_objects, sql
):
    with pytest.raises(QueryNotAllowedError):
        run_parameterized_query(
            spark, shop_dir, sql.replace("FOLDER", shop_dir), {"name": "salaries"}
        )
    assert spark._jvm.java.lang.System.getProperty("closeout.intruder") is None


def test_allows_parameters_subqueries_and_inline_tables(spark, shop_dir):
    sql = """
        WITH wanted AS (SELECT * FROM VALUES (10), (30) AS ids(id))
        SELECT purchaseorderid, 'reflect(parquet.`x`)' FROM purchaseorders
        WHERE purchaseorderid IN (SELECT id FROM wanted) AND numberoffinalizeditems > :least
    """
    assert to_tuples(run_parameterized_query(spark, shop_dir, sql, {"least": 0})) == [
        (30, "reflect(parquet.`x`)")
    ]
    assert spark.sql("SELECT reflect('java.lang.Math', 'abs', -1)").first()[0] == "1"
