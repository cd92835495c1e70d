"""Index of the reference SQL (DuckDB) that states what a query returns.

Each statement reads the tables registered as views under their own names.
The tests run the Spark plan and the statement over the same data and compare
the results as multisets.
"""

from __future__ import annotations

from pathlib import Path

from deskpulse.plans.cleaning_sql import CLEANING_REFERENCE_SQL
from deskpulse.plans.kpis_sql import KPI_REFERENCE_SQL
from deskpulse.plans.reports_sql import REPORT_REFERENCE_SQL

_SQL_FOLDER = Path(__file__).resolve().parent / "operators" / "sql"


def reference_sql() -> dict[str, str]:
    out = {path.stem: path.read_text() for path in sorted(_SQL_FOLDER.glob("*.sql"))}
    out.update(KPI_REFERENCE_SQL)
    out.update(REPORT_REFERENCE_SQL)
    out.update(CLEANING_REFERENCE_SQL)
    return out
