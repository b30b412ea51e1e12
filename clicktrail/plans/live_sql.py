"""DuckDB SQL queries that reproduce the final results of the streaming queries."""

from clicktrail.plans.inputs import TRAINING_END
from clicktrail.plans.inputs_sql import (
    CATALOG,
    CLEAN,
    IS_COMPLETE_VISIT,
    ON_TIME,
    RECEIVED_IN_TRAINING,
    USABLE_INTERACTION,
    clean_visits_ctes,
    cosines,
    hybrid,
    seeds,
    sessions,
    utc_date,
)

_ACCEPTED = (
    f"accepted AS (SELECT * FROM visits WHERE {IS_COMPLETE_VISIT} AND {ON_TIME})"
)
_TRAINED = f"{clean_visits_ctes(where=RECEIVED_IN_TRAINING)}, {CATALOG}, {cosines()}"
_RECOMMENDED = "coalesce(string_agg(item_id, ',' ORDER BY rec_rank), '') AS recommended"

STREAM_INGEST_VISITS = f"""
WITH {_ACCEPTED}
SELECT DISTINCT user_id, item_id, unix_ts, {utc_date("unix_ts")} AS visit_date FROM accepted"""

STREAM_CLEAN_SESSIONS = f"""
WITH {clean_visits_ctes(where=ON_TIME)}, {sessions()}
SELECT user_id, start_ts, end_ts, n_visits, item_list FROM sessions"""

STREAM_EXIT_CATEGORIES = f"""
WITH {clean_visits_ctes(where=ON_TIME)}, {CATALOG}
SELECT {utc_date("unix_ts")} AS exit_date, category, count(*) AS exit_count
FROM clean JOIN catalog USING (item_id) WHERE pos = length AND category IS NOT NULL GROUP BY ALL"""

STREAM_TOP_ITEMS = f"""
WITH {_ACCEPTED}, {CATALOG},
audiences AS (
    SELECT (unix_ts // 21600 - earlier) * 21600 AS window_start, category, item_id,
        count(DISTINCT user_id) AS n_users
    FROM accepted JOIN catalog USING (item_id), range(4) windows(earlier)
    WHERE category IS NOT NULL GROUP BY ALL)
SELECT * FROM audiences
QUALIFY row_number() OVER (PARTITION BY window_start, category ORDER BY n_users DESC, item_id) = 1"""

STREAM_USER_ITEM_MATRIX = f"""
SELECT user_id, item_id, count(*) AS n_visits, max(unix_ts) AS last_ts,
    avg(interaction) FILTER ({USABLE_INTERACTION}) AS weight
FROM visits WHERE {IS_COMPLETE_VISIT} GROUP BY ALL"""

STREAM_RECOMMENDATIONS = f"""
WITH {CLEAN}, {seeds()}, {cosines()}, {hybrid()}
SELECT query_id, {_RECOMMENDED} FROM rec_requests LEFT JOIN hybrid USING (query_id) GROUP BY query_id"""

STREAM_CURRENT_SESSION_RECOMMENDATIONS = f"""
WITH {_TRAINED}, {clean_visits_ctes("live", f"{ON_TIME} AND NOT {RECEIVED_IN_TRAINING}")},
{sessions(clean="live_firsts")},
latest AS (
    SELECT user_id AS query_id, ids AS item_ids, * FROM sessions
    QUALIFY session_id = max(session_id) OVER (PARTITION BY user_id)),
{seeds("latest")}, {hybrid()}
SELECT user_id, start_ts, item_list AS seeds, {_RECOMMENDED}
FROM latest LEFT JOIN hybrid USING (query_id) GROUP BY user_id, start_ts, item_list"""

STREAM_ONLINE_HIT_RATE = f"""
WITH {_TRAINED}, {_ACCEPTED}, {seeds()}, {hybrid()},
counted AS (
    SELECT *, epoch_us(requested_at) AS asked_at FROM rec_requests
    WHERE user_id IS NOT NULL AND asked_at >= {TRAINING_END * 10**6}),
successes AS (
    SELECT DISTINCT query_id, true AS hit
    FROM counted JOIN hybrid USING (query_id) JOIN accepted USING (user_id, item_id)
    WHERE unix_ts * 1000000 - asked_at BETWEEN 1 AND 1800000000)
SELECT make_timestamp(asked_at)::DATE AS request_date, count(*) AS total, count(hit) AS hits,
    hits / total AS hit_rate
FROM counted LEFT JOIN successes USING (query_id) GROUP BY request_date"""
