"""Tests for reading and staging data from files, databases and ad-hoc SQL."""

import sqlite3
from contextlib import closing

import pytest
from pyspark.errors import AnalysisException, ParseException

from tests import odd_shop, small_shop
from tests.support import assert_rows
from touchline.queries.steps import default_cost
from touchline.schemas import COSTS, SESSIONS, SOURCE_TABLES, STORED_CREDITS
from touchline.sources.database import JdbcDatabase, SqliteFile
from touchline.sources.dataset import SchemaError, scan_table
from touchline.sources.sql import get_dataset_tables, run_select

EDGE_CASE_TABLES = odd_shop.tables()


@pytest.fixture
def database_file(tmp_path):
    path = tmp_path / "shop #1.db"
    with closing(sqlite3.connect(path)) as connection, connection:
        for spec in SOURCE_TABLES:
            columns, placeholders = ", ".join(spec.columns), ", ?" * len(spec.columns)
            connection.execute(f"CREATE TABLE {spec.name} ({columns})")
            connection.executemany(
                f"INSERT INTO {spec.name} (rowid, {columns}) VALUES (?{placeholders})",
                [
                    (n * n - 50, *row)
                    for n, row in enumerate(EDGE_CASE_TABLES[spec.name])
                ],
            )
    return str(path)


def test_scan_rejects_file_missing_declared_column(spark, shop):
    with pytest.raises(SchemaError, match="channel_name"):
        scan_table(spark, SESSIONS, shop.path(COSTS))


@pytest.mark.parametrize("slices", [1, 11])
def test_partitioned_sqlite_read_returns_each_row_once(spark, database_file, slices):
    assert_rows(
        SqliteFile(database_file, slices).read(spark, COSTS),
        EDGE_CASE_TABLES[COSTS.name],
    )


def test_error_identifies_missing_database_or_table(spark, database_file, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.db"):
        SqliteFile(str(tmp_path / "absent.db")).read(spark, COSTS)
    with pytest.raises(SchemaError, match="no table stored_credits"):
        SqliteFile(database_file).read(spark, STORED_CREDITS)


def test_partitioned_jdbc_read_returns_each_row_once(spark):
    url = "jdbc:derby:memory:shop;create=true"
    rows = [("0a", 1.5), ("7", None), ("7f", 0.0), ("zz", 2.0), ("", 3.0), (None, 4.0)]
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    statement = connection.createStatement()
    statement.execute(
        "CREATE TABLE session_costs (session_id VARCHAR(64), cost DOUBLE)"
    )
    for row in rows:
        statement.execute(
            f"INSERT INTO session_costs VALUES {row}".replace("None", "NULL")
        )
    connection.close()
    database = JdbcDatabase(url)
    assert_rows(database.read(spark, COSTS), rows)
    assert database.count(spark, COSTS) == len(rows)


def test_sql_parameter_binding_prevents_injection(spark, shop):
    def get_user_ids(channel):
        statement = "SELECT user_id FROM session_sources WHERE channel_name = :c ORDER BY 1 DESC;"
        result = run_select(spark, get_dataset_tables(shop), statement, {"c": channel})
        return [row.user_id for row in result.collect()]

    assert get_user_ids("Paid") == ["u3", "u1", "u1"]
    assert get_user_ids("x' OR '1' = '1") == []


def test_sql_accepts_leading_cte(spark, shop):
    statement = "WITH all_costs AS (SELECT * FROM session_costs) SELECT * FROM all_costs -- done"
    assert_rows(
        run_select(spark, get_dataset_tables(shop), statement), small_shop.COSTS
    )


@pytest.mark.parametrize(
    "ending", ["", "; -- it's done", ";/* done; */ ;\n", " -- a; b\n;"]
)
def test_sql_accepts_trailing_semicolons_and_comments(spark, ending):
    assert_rows(run_select(spark, {}, f"SELECT 'a\\'; --'{ending}"), [("a'; --",)])


def test_query_raises_schema_error_on_missing_column(spark, shop, tmp_path):
    shop.costs.withColumnRenamed("cost", "price").write.parquet(
        f"{tmp_path}/session_costs.parquet"
    )
    with pytest.raises(SchemaError, match="cost"):
        default_cost(spark, str(tmp_path))


def test_sql_propagates_errors_and_rejects_commands(spark, shop):
    with pytest.raises(AnalysisException, match="nowhere"):
        run_select(spark, {}, "SELECT * FROM nowhere")
    with pytest.raises(ParseException):
        run_select(spark, get_dataset_tables(shop), "DROP VIEW conversions")
