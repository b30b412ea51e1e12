"""DuckDB SQL equivalents of the reporting queries."""

from clicktrail.plans.inputs_sql import (
    CLEAN,
    IS_COMPLETE_VISIT,
    ITEM_COUNTS,
    clean_visits_ctes,
    sessions,
    utc_date,
)

_EXITS = """
exits AS (
    SELECT category, count(*) AS exit_count,
        (row_number() OVER (ORDER BY count(*) DESC, category))::INT AS exit_rank
    FROM clean JOIN catalog USING (item_id) WHERE pos = length AND category IS NOT NULL GROUP BY category)"""

_COUNTRIES = """
user_counts AS (
    SELECT user_id, country, count(*) AS visit_count
    FROM clean JOIN directory USING (user_id) WHERE country IS NOT NULL GROUP BY ALL),
countries AS (
    SELECT country, count(*) AS n_users, sum(visit_count)::BIGINT AS n_visits, avg(visit_count) AS avg_visits,
        (row_number() OVER (ORDER BY avg(visit_count) DESC, country))::INT AS country_rank
    FROM user_counts GROUP BY country)"""


def headline_report_sql(input_ctes: str) -> str:
    """Build the one-row summary query. ``input_ctes`` must define ``clean``, ``catalog`` and ``directory``."""
    return f"""
WITH {input_ctes}, {sessions()}, {_EXITS}, {_COUNTRIES}
SELECT count(*) AS n_sessions, count(DISTINCT session_id) AS n_session_ordinals, avg(n_visits) AS avg_length,
    (SELECT category FROM exits WHERE exit_rank = 1) AS exit_category,
    (SELECT exit_count FROM exits WHERE exit_rank = 1) AS exit_count,
    (SELECT country FROM countries WHERE country_rank = 1) AS top_country,
    (SELECT avg_visits FROM countries WHERE country_rank = 1) AS top_country_avg
FROM sessions"""


ANALYSIS_REPORT = headline_report_sql(CLEAN)

SESSION_LENGTH_HISTOGRAM = f"""
WITH {CLEAN}, {sessions()},
doubled_span AS (
    SELECT coalesce(2 * min(n_visits) - (min(n_visits) = max(n_visits))::INT, 0) AS low,
        coalesce(2 * max(n_visits) + (min(n_visits) = max(n_visits))::INT, 2) AS high
    FROM sessions),
twentieths AS (
    SELECT bin_no, 10 * low + bin_no * (high - low) AS lower, lower + high - low AS upper
    FROM doubled_span, range(10) bins(bin_no))
SELECT bin_no::INT AS bin_no, lower / 20 AS lower_edge, upper / 20 AS upper_edge,
    (SELECT count(*) FROM sessions
     WHERE 20 * n_visits >= lower AND (20 * n_visits < upper OR bin_no = 9)) AS n_sessions
FROM twentieths"""

EXIT_CATEGORY_COUNTS = f"WITH {CLEAN}, {_EXITS} SELECT * FROM exits"

USER_VISIT_COUNTS = f"WITH {CLEAN}, {_COUNTRIES} SELECT * FROM user_counts"

COUNTRY_AVG_VISITS = f"WITH {CLEAN}, {_COUNTRIES} SELECT * FROM countries"

ITEMS_BY_VISITS = f"""
WITH {CLEAN}, {ITEM_COUNTS}
SELECT category, item_id, visit_count,
    row_number() OVER (PARTITION BY category ORDER BY visit_count, item_id) AS pos
FROM item_counts JOIN catalog USING (item_id) WHERE category IS NOT NULL"""

TOP_ITEM_PER_CATEGORY = f"""
WITH {CLEAN}, {ITEM_COUNTS}
SELECT category, item_id, visit_count FROM item_counts JOIN catalog USING (item_id) WHERE category IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY category ORDER BY visit_count DESC, item_id) = 1"""

JSON_LOG_EXIT_CATEGORIES = f"""
WITH json_visits AS (
    SELECT user_id, epoch_us(ts) AS unix_ts,
        CASE WHEN NOT json_valid(props) THEN NULL
            WHEN json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(props, '$.k') AS BIGINT) END AS item_id,
        [event_id, item_id] AS event_seq
    FROM events),
{clean_visits_ctes(source="json_visits", gap=28800 * 10**6)},
catalog AS (SELECT p_partkey AS item_id, p_type AS category FROM part), {_EXITS}
SELECT category, exit_count FROM exits"""

INPUT_QUALITY_AUDIT = f"""
WITH {CLEAN}, complete AS (SELECT * FROM clean_numbered)
SELECT 'visits' AS measure, count(*) AS n FROM visits
UNION ALL SELECT 'incomplete', count(*) FROM visits ANTI JOIN complete USING (event_seq)
UNION ALL SELECT 'repeat_in_session', count(*) FROM complete ANTI JOIN clean_firsts USING (event_seq)
UNION ALL SELECT 'single_visit', count(*) FROM clean_firsts WHERE length = 1
UNION ALL SELECT 'clean', count(*) FROM clean
UNION ALL SELECT 'resent', count(*) - count(DISTINCT (user_id, item_id, unix_ts)) FROM complete
UNION ALL SELECT 'late', count(*) FROM complete WHERE epoch_us(received_at) > (unix_ts + 86400) * 1000000
UNION ALL SELECT 'unlisted_item', count(*) FROM complete ANTI JOIN catalog USING (item_id)
UNION ALL SELECT 'unlisted_user', count(*) FROM complete ANTI JOIN directory USING (user_id)
UNION ALL SELECT 'repeated_performers', count(*) - count(DISTINCT item_id) FROM performers
UNION ALL SELECT 'repeated_viewers', count(*) - count(DISTINCT user_id) FROM viewers"""

SESSION_GAP_SWEEP = " UNION ALL ".join(f"""(
WITH {clean_visits_ctes(gap=gap)}, {sessions()}
SELECT {gap} AS gap_seconds, (SELECT count(*) FROM clean_firsts WHERE pos = 1) AS n_raw_sessions,
    count(*) AS n_sessions, avg(n_visits) AS avg_length, max(n_visits) AS max_length
FROM sessions)""" for gap in (1800, 3600, 14400, 28800, 86400))

DAILY_SESSION_STATS = f"""
WITH {CLEAN}, {sessions()},
dated AS (
    SELECT *, {utc_date("start_ts")} AS start_date, min(start_date) OVER (PARTITION BY user_id) AS first_date
    FROM sessions)
SELECT start_date, count(*) AS n_sessions, count(DISTINCT user_id) AS n_users,
    count(DISTINCT user_id) FILTER (start_date = first_date) AS new_users,
    (SELECT count(DISTINCT user_id) FROM dated week
     WHERE week.start_date BETWEEN day.start_date - 6 AND day.start_date) AS users_7d,
    avg(n_visits) AS avg_length, median(end_ts - start_ts) AS median_seconds
FROM dated day GROUP BY start_date"""

CATEGORY_BOUNCE_RATES = f"""
WITH {CLEAN}
SELECT category, count(*) AS n_visits, count(*) FILTER (pos = 1) AS entries,
    count(*) FILTER (pos = length) AS exits, count(*) FILTER (length = 1) AS bounces,
    exits / n_visits AS exit_rate, bounces / nullif(entries, 0) AS bounce_rate
FROM clean_firsts JOIN catalog USING (item_id) WHERE category IS NOT NULL GROUP BY category"""

COUNTRY_CATEGORY_TOTALS = f"""
WITH {CLEAN}
SELECT ['both', 'country', 'category', 'all'][grouping(country, category) + 1] AS grain, country, category,
    count(*) AS n_visits, count(DISTINCT (user_id, session_id)) AS n_sessions,
    count(DISTINCT user_id) AS n_users
FROM clean LEFT JOIN catalog USING (item_id) LEFT JOIN directory USING (user_id)
GROUP BY CUBE (country, category)"""

TRENDING_ITEMS = f"""
WITH {CLEAN},
weekly AS (
    SELECT item_id, date_trunc('week', {utc_date("unix_ts")})::DATE AS week_start, count(*) AS visit_count
    FROM clean GROUP BY ALL),
grown AS (
    SELECT now.*, now.visit_count - coalesce(earlier.visit_count, 0) AS growth
    FROM weekly now
    LEFT JOIN weekly earlier ON earlier.item_id = now.item_id AND earlier.week_start = now.week_start - 7)
SELECT week_start, category,
    (row_number() OVER (PARTITION BY week_start, category ORDER BY growth DESC, item_id))::INT AS trend_rank,
    item_id, visit_count, growth
FROM grown JOIN catalog USING (item_id) WHERE growth > 0 AND category IS NOT NULL QUALIFY trend_rank <= 3"""

COHORT_RETENTION = f"""
WITH {CLEAN}, {sessions()},
weeks AS (SELECT DISTINCT user_id, date_trunc('week', {utc_date("start_ts")})::DATE AS week FROM sessions),
members AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
cohorts AS (SELECT cohort_week, count(*) AS cohort_users FROM members GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no, cohort_users, count(*) AS active_users,
    active_users / cohort_users AS retention
FROM weeks JOIN members USING (user_id) JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, cohort_users"""

FREQUENT_CLICK_PATHS = f"""
WITH RECURSIVE {CLEAN},
held AS (
    SELECT user_id, session_id, pos, length, 1 AS n_items, item_id::TEXT AS item_path, 0::BIGINT AS n_before,
        count(*) OVER (PARTITION BY item_id) AS n_sessions
    FROM clean
    UNION ALL
    SELECT held.user_id, held.session_id, step.pos, held.length, n_items + 1, item_path || ',' || item_id, n_sessions,
        count(*) OVER (PARTITION BY item_path, item_id)
    FROM held JOIN clean step
        ON step.user_id = held.user_id AND step.session_id = held.session_id AND step.pos = held.pos + 1
    WHERE n_sessions >= 10)
SELECT item_path, n_items, n_sessions, count(DISTINCT user_id) AS n_users, count(*) FILTER (pos = length) AS n_exits,
    n_sessions / n_before AS step_rate
FROM held WHERE n_items >= 2 AND n_sessions >= 10 GROUP BY item_path, n_items, n_sessions, n_before"""

PERFORMER_WATCH_TIME = f"""
WITH kept AS (SELECT user_id, item_id, unix_ts, min(event_seq) AS event_seq FROM visits WHERE {IS_COMPLETE_VISIT} GROUP BY ALL),
periods AS (
    SELECT item_id, unix_ts, lead(unix_ts) OVER (PARTITION BY user_id ORDER BY unix_ts, event_seq) - unix_ts AS pause,
        if(pause < 28800, pause, NULL) AS seconds
    FROM kept),
audiences AS (
    SELECT item_id, moment, (sum(change) OVER (PARTITION BY item_id ORDER BY moment))::BIGINT AS viewers
    FROM (
        SELECT item_id, unnest([unix_ts, unix_ts + seconds]) AS moment, unnest([1, -1]) AS change
        FROM periods WHERE seconds > 0)),
peaks AS (SELECT * FROM audiences QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY viewers DESC, moment) = 1)
SELECT item_id, count(*) AS n_visits, count(seconds) AS n_timed, coalesce(sum(seconds), 0)::BIGINT AS watch_seconds,
    coalesce(viewers, 0) AS peak_viewers, moment AS peak_ts
FROM periods LEFT JOIN peaks USING (item_id) GROUP BY item_id, viewers, moment"""
