"""Reference SQL (DuckDB) for the extract cleaning jobs. Used by the tests to
check the Spark plans."""

_MARKERS = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
            "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")
_TEXT = ["issue_tracker", "escalation_level", "timeline_status", "event_timestamp", "first_response_timestamp",
         "resolution_timestamp", "date_only", "ticket_creation_date", "product", "issue_type", "priority_level",
         "issue_title", "sub_module", "school_name", "region", "country", "county", "regional_manager_name",
         "relationship_manager_name", "resolved_by_name"]
_DATES = ["event_timestamp", "first_response_timestamp", "resolution_timestamp", "date_only", "ticket_creation_date"]
_TOKENS = [("school_name", "School"), ("regional_manager_name", "Regional Manager"),
           ("relationship_manager_name", "Relationship Manager"), ("resolved_by_name", "Agent"),
           ("region", "Region"), ("country", "Country"), ("county", "Location")]


def _clean(c: str) -> str:
    return f"CASE WHEN {c} IN ({_MARKERS}) THEN NULL ELSE {c} END AS {c}"


CLEAN_EXTRACT = "(SELECT line_no, " + ", ".join(_clean(c) for c in _TEXT) + " FROM tracker_extract)"


def _parse(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}') "
        f"THEN try_strptime({c}, '%d/%m/%Y %H:%M:%S') "
        f"WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{1,2}}') "
        f"THEN try_strptime({c}, '%d/%m/%Y %H:%M') "
        f"WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}} \\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}') "
        f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
    )


NULL_MARKER_CLEANUP_SQL = f"SELECT * FROM {CLEAN_EXTRACT}"

NORMALIZE_TIMESTAMPS_SQL = (
    "SELECT line_no, " + ", ".join(f"{_parse(c)} AS {c}" for c in _DATES) + f" FROM {CLEAN_EXTRACT}"
)

EXTRACT_DATE_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS present, count({_parse(c)}) AS parsed, "
    f"count({c}) - count({_parse(c)}) AS failed FROM {CLEAN_EXTRACT}"
    for c in _DATES
)

_NUMBERED = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{p}' AS prefix, {c} AS value, min(line_no) AS first_line "
    f"FROM {CLEAN_EXTRACT} GROUP BY {c}"
    for c, p in _TOKENS
)

TOKEN_DICTIONARY_SQL = f"""
SELECT column_name, value, prefix || ' ' || n AS token FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY first_line) AS n FROM ({_NUMBERED})
) WHERE value IS NOT NULL
"""

_TOKEN_JOINS = " ".join(
    f"LEFT JOIN d d_{c} ON d_{c}.column_name = '{c}' AND d_{c}.value = x.{c}" for c, _ in _TOKENS
)
_OUT_COLS = []
for _c in _TEXT:
    if _c in _DATES:
        _OUT_COLS.append(f"{_parse('x.' + _c)} AS {_c}")
    elif _c in dict(_TOKENS):
        _OUT_COLS.append(f"d_{_c}.token AS {_c}")
    elif _c == "issue_title":
        _OUT_COLS.append("'Generic Issue Description' AS issue_title")
    elif _c == "sub_module":
        _OUT_COLS.append("'Generic Module' AS sub_module")
    else:
        _OUT_COLS.append(f"x.{_c}")

ANONYMIZE_EXTRACT_SQL = (
    f"WITH d AS ({TOKEN_DICTIONARY_SQL}) SELECT x.line_no, " + ", ".join(_OUT_COLS)
    + f" FROM {CLEAN_EXTRACT} x {_TOKEN_JOINS}"
)

CLEANING_REFERENCE_SQL = {
}

REQUIRED_COLUMNS_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, EXISTS (SELECT 1 FROM information_schema.columns "
    f"WHERE table_name = 'tracker_extract' AND column_name = '{c}') AS present"
    for c in _DATES + [c for c, _ in _TOKENS]
)

_SENSITIVE = [c for c, _ in _TOKENS] + ["issue_title", "sub_module"]

PII_LEAK_CHECK_SQL = (
    f"WITH d AS ({TOKEN_DICTIONARY_SQL}), out AS (SELECT x.line_no, " + ", ".join(_OUT_COLS)
    + f" FROM {CLEAN_EXTRACT} x {_TOKEN_JOINS}), orig AS ("
    + " UNION ".join(f"SELECT {c} AS v FROM {CLEAN_EXTRACT} WHERE {c} IS NOT NULL" for c in _SENSITIVE)
    + ") "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NOT NULL AND {c} IN (SELECT v FROM orig)) "
        f"AS leaked_lines FROM out"
        for c in _SENSITIVE
    )
)
