"""DuckDB SQL reference implementations of the queries over uploaded files."""

from clicktrail.plans.evaluations_sql import model_hit_rates_sql
from clicktrail.plans.inputs_sql import CATALOG, cases, clean_visits_ctes, seeds
from clicktrail.plans.reports_sql import headline_report_sql

_RECORDS = """
split_lines AS (
    SELECT feed, file_name, line_id, list_transform(
        regexp_extract_all(rtrim(raw_line, chr(13)) || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')) AS fields
    FROM upload_lines WHERE rtrim(raw_line, chr(13)) <> ''),
records AS (
    SELECT *, first_value(fields) OVER in_file AS header FROM split_lines
    WINDOW in_file AS (PARTITION BY feed, file_name ORDER BY line_id)
    QUALIFY row_number() OVER in_file > 1)"""


def _field(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


def _number(name: str) -> str:
    return f"try_cast(regexp_extract({_field(name)}, '^ *([0-9]+) *$', 1) AS BIGINT)"


def _dimension_cte(feed: str, key: str, *value_columns: str) -> str:
    return f"""
delivered_{feed} AS (
    SELECT * FROM (
        SELECT DISTINCT file_name, header, {_number(key)} AS {key},
            {", ".join(f"{_field(name)} AS {name}" for name in value_columns)}
        FROM records WHERE feed = '{feed}' AND len(fields) <= len(header) AND {key} IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY file_name, {key}) = 1)"""


_ITEMS = _dimension_cte("items", "item_id", "category", "hair", "eyes")
_USERS = _dimension_cte("users", "user_id", "country")

_EVENTS = f"""
delivered_events AS (
    SELECT file_name, line_id, {_number("user_id")} AS user_id, {_number("item_id")} AS item_id,
        {_number("timestamp")} AS unix_ts,
        if(list_contains(header, 'interaction'), try_cast({_field("interaction")} AS DOUBLE), 1)
            AS interaction
    FROM records
    WHERE feed = 'events' AND len(fields) <= len(header)
        AND user_id IS NOT NULL AND item_id IS NOT NULL AND unix_ts <= 9223372036
        AND coalesce(regexp_full_match({_field("interaction")}, '-?[0-9]+([.][0-9]+)?'), true))"""

LOAD_EVENT_FILES = f"""
WITH {_RECORDS}, {_EVENTS}
SELECT file_name, user_id, item_id, make_timestamp(unix_ts * 1000000) AS ts, interaction
FROM delivered_events"""

LOAD_ITEM_FILES = (
    f"WITH {_RECORDS}, {_ITEMS} SELECT * EXCLUDE (header) FROM delivered_items"
)

LOAD_USER_FILES = (
    f"WITH {_RECORDS}, {_USERS} SELECT * EXCLUDE (header) FROM delivered_users"
)

LOAD_SESSION_FILES = f"""
WITH {_RECORDS}
SELECT file_name, {_field("session_id")} AS session_id, {_field("user_id")} AS user_id,
    {_field("session_items")} AS session_items
FROM records WHERE feed = 'sessions'"""

_DELIVERED_INPUTS = f"""{_RECORDS}, {_EVENTS}, {_ITEMS}, {_USERS},
ordered_events AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_id) AS event_seq FROM delivered_events),
{clean_visits_ctes(source="ordered_events")},
catalog AS (SELECT * FROM delivered_items QUALIFY file_name = max(file_name) OVER (PARTITION BY item_id)),
directory AS (
    SELECT * FROM delivered_users QUALIFY file_name = max(file_name) OVER (PARTITION BY user_id))"""

ANALYZE_UPLOADED_FILES = headline_report_sql(_DELIVERED_INPUTS)

EVALUATE_UPLOADED_FILES = f"""
WITH {_DELIVERED_INPUTS}, {cases(f"({LOAD_SESSION_FILES})")}, {seeds("cases")}, {model_hit_rates_sql(5, 10)}"""

CATALOG_UPSERT = f"""
WITH {_RECORDS}, {_ITEMS}, {CATALOG},
versions AS (
    SELECT * FROM delivered_items
    UNION ALL BY NAME SELECT *, ['category', 'hair', 'eyes'] AS header FROM catalog),
merged AS (
    SELECT item_id,
        last(category ORDER BY file_name NULLS FIRST) FILTER (list_contains(header, 'category')) AS category,
        last(hair ORDER BY file_name NULLS FIRST) FILTER (list_contains(header, 'hair')) AS hair,
        last(eyes ORDER BY file_name NULLS FIRST) FILTER (list_contains(header, 'eyes')) AS eyes
    FROM versions GROUP BY item_id)
SELECT merged.*,
    CASE WHEN catalog.item_id IS NULL THEN 'inserted'
        WHEN merged.category IS DISTINCT FROM catalog.category OR merged.hair IS DISTINCT FROM catalog.hair
            OR merged.eyes IS DISTINCT FROM catalog.eyes THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM merged LEFT JOIN catalog ON merged.item_id = catalog.item_id"""
