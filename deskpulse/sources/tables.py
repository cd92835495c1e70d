"""Declared schemas of the ticket tables and a checked loader.

Each table lives at ``<folder>/<name>.parquet`` (a file or a folder of parts).
Loading checks every declared column for presence and type and fails with the
table and column named; extra columns are ignored and only declared columns are
projected, so Parquet column pruning applies from the first scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TABLE_SCHEMAS: dict[str, str] = {
    "issue_timeline": (
        "id BIGINT, issue_tracker BIGINT, escalation_level STRING, status STRING, "
        "event_timestamp TIMESTAMP_NTZ, first_response_timestamp TIMESTAMP_NTZ, "
        "resolution_timestamp TIMESTAMP_NTZ, assigned_by BIGINT, assigned_to BIGINT, "
        "resolved_by BIGINT, created_at TIMESTAMP_NTZ"
    ),
    "issue_tracker": (
        "id BIGINT, issue_category STRING, product STRING, status STRING, sub_module STRING, "
        "title STRING, issue_type STRING, sla BIGINT, school BIGINT, created_by_id BIGINT, "
        "created_at TIMESTAMP_NTZ"
    ),
    "service_level_agreement": "id BIGINT, priority_level STRING, max_duration STRING, deleted INT",
    "customer_support_agents": "id BIGINT, agent BIGINT, type STRING, availability_status STRING",
    "users": "id BIGINT, first_name STRING, last_name STRING, sur_name STRING",
    "schools": (
        "id BIGINT, school_name STRING, region_name STRING, country_name STRING, "
        "relationship_manager BIGINT, regional_manager BIGINT"
    ),
    "tier_sla_policy": "id BIGINT, escalation_level STRING, priority_level STRING, max_duration STRING",
    "product_generics": "product STRING, generic_name STRING",
    "tracker_extract": (
        "line_no BIGINT, issue_tracker STRING, escalation_level STRING, timeline_status STRING, "
        "event_timestamp STRING, first_response_timestamp STRING, resolution_timestamp STRING, "
        "date_only STRING, ticket_creation_date STRING, product STRING, issue_type STRING, "
        "priority_level STRING, issue_title STRING, sub_module STRING, school_name STRING, "
        "region STRING, country STRING, county STRING, regional_manager_name STRING, "
        "relationship_manager_name STRING, resolved_by_name STRING"
    ),
}

# The six tables the ticket view reads.
SOURCE_TABLES = (
    "issue_timeline", "issue_tracker", "service_level_agreement",
    "customer_support_agents", "users", "schools",
)


class SchemaMismatch(ValueError):
    """A declared column is missing from a table or has another type."""


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def check_schema(df: DataFrame, name: str, schema: StructType | None = None) -> DataFrame:
    """Project ``df`` to the declared columns, failing on a missing or mistyped one."""
    schema = schema or declared_schema(name)
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"{name}.{field.name} is missing")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"{name}.{field.name} has type {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from ``folder`` and check it against its declared schema."""
    return check_schema(spark.read.parquet(table_path(folder, name)), name)


@dataclass(frozen=True)
class TicketTables:
    """The source tables of the ticket view, as lazily scanned DataFrames."""

    issue_timeline: DataFrame
    issue_tracker: DataFrame
    service_level_agreement: DataFrame
    customer_support_agents: DataFrame
    users: DataFrame
    schools: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "TicketTables":
        return cls(**{name: read_table(spark, folder, name) for name in SOURCE_TABLES})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SOURCE_TABLES}


def load_ticket_tables(spark: SparkSession, folder: str) -> TicketTables:
    """Read the six source tables with their declared schemas."""
    return TicketTables.from_folder(spark, folder)


def table_row_counts(tables: TicketTables) -> DataFrame:
    """One row per source table with the number of rows read, repeats included.

    The counts are computed by Spark as one union of global aggregates, each
    a partial count per file split followed by a one-row merge.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for name, df in tables.as_dict().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
