import pytest

from deskpulse.sources.tables import SchemaMismatch, check_schema, load_ticket_tables, table_row_counts


def test_row_counts_include_repeats(spark, data_root):
    folder = f"{data_root}/odd"
    counts = {r["table_name"]: r["row_count"] for r in table_row_counts(load_ticket_tables(spark, folder)).collect()}
    raw = spark.read.parquet(f"{folder}/issue_timeline.parquet").count()
    assert counts["issue_timeline"] == raw and len(counts) == 6


def test_schema_mismatch_names_table_and_column(spark):
    df = spark.createDataFrame([(1, "x")], "id string, agent string")
    with pytest.raises(SchemaMismatch, match="customer_support_agents.id has type string"):
        check_schema(df, "customer_support_agents")
    with pytest.raises(SchemaMismatch, match="customer_support_agents.type is missing"):
        check_schema(df.selectExpr("cast(id as bigint) id", "cast(1 as bigint) agent"), "customer_support_agents")
