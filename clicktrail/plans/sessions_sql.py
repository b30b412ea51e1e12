"""DuckDB SQL equivalents of the session queries."""

from clicktrail.plans.inputs_sql import (
    CLEAN,
    RECEIVED_BEFORE_LAST_BATCH,
    RECEIVED_IN_TRAINING,
    clean_visits_ctes,
    sessions,
)

CLEAN_SESSIONS = f"""
WITH {CLEAN}
SELECT event_seq, user_id, session_id, item_id, pos, make_timestamp(unix_ts * 1000000) AS ts FROM clean"""

SESSIONIZE_VISITS = f"""
WITH {CLEAN}
SELECT event_seq, user_id, item_id, make_timestamp(unix_ts * 1000000) AS ts,
    gap_seconds, new_session, session_id
FROM clean_numbered"""

SESSION_SUMMARIES = f"""
WITH {CLEAN}, {sessions()}
SELECT user_id, session_id, n_visits, start_ts, end_ts, ids[1] AS entry_item, ids[-1] AS exit_item, item_list
FROM sessions"""

ENRICHED_VISITS = f"""
WITH {CLEAN}
SELECT event_seq, user_id, item_id, category, hair, eyes, country,
    catalog.item_id IS NOT NULL AS item_listed, directory.user_id IS NOT NULL AS user_listed
FROM clean LEFT JOIN catalog USING (item_id) LEFT JOIN directory USING (user_id)"""

EXPORT_SESSION_LINES = f"""
WITH {CLEAN}, {sessions()}
SELECT user_id, session_id, item_list || chr(9) || ids[-1] AS text_line FROM sessions"""

EXPORT_EVALUATION_SESSIONS = f"""
WITH {CLEAN}, {sessions()}
SELECT session_id::VARCHAR AS session_id, user_id::VARCHAR AS user_id, item_list AS session_items
FROM sessions"""

INCREMENTAL_SESSIONS = f"""
WITH {CLEAN}, {sessions()},
{clean_visits_ctes("clean_1", RECEIVED_IN_TRAINING)}, {sessions("after_1", "clean_1")},
{clean_visits_ctes("clean_2", RECEIVED_BEFORE_LAST_BATCH)}, {sessions("after_2", "clean_2")}
SELECT user_id, start_ts, item_list,
    CASE WHEN after_2.n_visits IS NULL THEN 3 WHEN after_1.n_visits IS NULL THEN 2 ELSE 1 END AS since_batch
FROM sessions
LEFT JOIN after_1 USING (user_id, start_ts, item_list)
LEFT JOIN after_2 USING (user_id, start_ts, item_list)"""
