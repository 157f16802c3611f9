"""Temporary SQL views over the store tables, the checks and the PPDA table. Rerunning replaces the views."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pitchframe.operators.checks import CHECKS
from pitchframe.operators.pressing import team_ppda
from pitchframe.operators.scorecards import qa_summary
from pitchframe.operators.tallies import count_check_failures
from pitchframe.schema import Tables
from pitchframe.sources.published import PublishedTables


def register_check_views(tables: Tables) -> DataFrame:
    """Register each check's failing rows as `qa_<check>` and their counts as `qa_summary`, and return the summary."""
    for check in CHECKS:
        check.run(tables).createOrReplaceTempView(f"qa_{check.name}")
    summary = qa_summary(count_check_failures(tables))
    summary.createOrReplaceTempView("qa_summary")
    return summary


def register_ppda_view(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Expose the PPDA table as `analytics_team_ppda`, and return it."""
    ppda = team_ppda(matches, events)
    ppda.createOrReplaceTempView("analytics_team_ppda")
    return ppda


def register_views(tables: Tables) -> None:
    """Register the check views, the PPDA view, and a `store_<name>` view for each table."""
    for name, df in tables._asdict().items():
        df.createOrReplaceTempView(f"store_{name}")
    register_check_views(tables)
    register_ppda_view(tables.matches, tables.events)


def run_query(tables: Tables, statement: str) -> DataFrame:
    """Run a SQL query over the views. It is wrapped in parentheses so that DDL and DML statements fail to parse."""
    register_views(tables)
    return tables.events.sparkSession.sql(f"({statement.strip().rstrip(';')}\n)")


def export_query(tables: Tables, statement: str, output: PublishedTables) -> DataFrame:
    """Overwrite the `result` table with the full result of a SQL query, and read it back.

    Parquet requires unique column names and concrete types, so duplicate names are suffixed with underscores and
    void columns (untyped NULLs) are cast to string.
    """
    result, unique_names = run_query(tables, statement), {}
    for name in result.columns:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    result = result.toDF(*unique_names.values())
    void_casts = {
        name: lit(None).cast("string")
        for name, sql_type in result.dtypes
        if sql_type == "void"
    }
    output.commit({"result": result.withColumns(void_casts)})
    return output.read("result")
