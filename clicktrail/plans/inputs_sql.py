"""Common table expressions (CTEs) shared by the SQL queries. They favour readability over performance."""

from clicktrail.plans.inputs import LAST_BATCH_START, TRAINING_END

IS_COMPLETE_VISIT = (
    "user_id IS NOT NULL AND item_id IS NOT NULL AND unix_ts IS NOT NULL"
)
ON_TIME = "abs(epoch_us(received_at) - unix_ts * 1000000) <= 86400000000"
RECEIVED_IN_TRAINING = f"epoch_us(received_at) < {TRAINING_END * 10**6}"
RECEIVED_BEFORE_LAST_BATCH = f"epoch_us(received_at) < {LAST_BATCH_START * 10**6}"
USABLE_INTERACTION = "interaction >= 0 AND isfinite(interaction)"

CATALOG = "catalog AS (SELECT DISTINCT item_id, category, hair, eyes FROM performers)"
USER_DIRECTORY = "directory AS (SELECT DISTINCT user_id, country FROM viewers)"

ITEM_LABELS = """
item_labels AS (
    SELECT * FROM (
        SELECT item_id, 'category' AS attribute, category AS label, 1 AS place FROM catalog
        UNION ALL SELECT item_id, 'hair', hair, 2 FROM catalog
        UNION ALL SELECT item_id, 'eyes', eyes, 3 FROM catalog)
    WHERE label IS NOT NULL)"""


def cases(source: str = "eval_sessions") -> str:
    """Build the ``cases`` CTE from test sessions with at least one seed item and a target."""
    return rf"""
cases AS MATERIALIZED (
    SELECT row_number() OVER () AS query_id, session_id, user_id, ids[:-2] AS item_ids, ids[-1] AS target
    FROM (
        SELECT *, list_filter(
            list_transform(
                string_split(session_items, ','),
                lambda token: try_cast(regexp_extract(token, '^[\s\v]*([0-9]+)[\s\v]*$', 1) AS BIGINT)),
            lambda id: id IS NOT NULL) AS ids
        FROM {source})
    WHERE len(ids) >= 2)"""


def utc_date(seconds: str) -> str:
    """Build a SQL expression that converts Unix seconds to a UTC date."""
    return f"make_timestamp({seconds} * 1000000)::DATE"


def clean_visits_ctes(
    name: str = "clean", where: str = "true", source: str = "visits", gap: int = 28800
) -> str:
    """Build the CTEs that clean the visit log.

    ``<name>_numbered`` sessionizes complete visits, ``<name>_firsts`` keeps the first visit to each item
    per session, and ``<name>`` drops single-item sessions.
    """
    return f"""
{name}_numbered AS (
    SELECT *, (sum(new_session::INT) OVER (
        PARTITION BY user_id ORDER BY unix_ts, event_seq))::BIGINT AS session_id
    FROM (
        SELECT *,
            unix_ts - lag(unix_ts) OVER (PARTITION BY user_id ORDER BY unix_ts, event_seq) AS gap_seconds,
            coalesce(gap_seconds >= {gap}, false) AS new_session
        FROM {source} WHERE {IS_COMPLETE_VISIT} AND {where})),
{name}_firsts AS (
    SELECT *,
        (row_number() OVER (PARTITION BY user_id, session_id ORDER BY unix_ts, event_seq))::INT AS pos,
        count(*) OVER (PARTITION BY user_id, session_id) AS length
    FROM (
        SELECT * FROM {name}_numbered
        QUALIFY row_number() OVER (
            PARTITION BY user_id, session_id, item_id ORDER BY unix_ts, event_seq) = 1)),
{name} AS (SELECT * FROM {name}_firsts WHERE length >= 2)"""


def sessions(name: str = "sessions", clean: str = "clean") -> str:
    """Build a CTE that aggregates cleaned visits to one row per session."""
    return f"""
{name} AS (
    SELECT user_id, session_id, count(*) AS n_visits, min(unix_ts) AS start_ts, max(unix_ts) AS end_ts,
        list(item_id ORDER BY pos) AS ids, string_agg(item_id, ',' ORDER BY pos) AS item_list
    FROM {clean} GROUP BY user_id, session_id)"""


def cosines(name: str = "cosines", visits: str = "clean") -> str:
    """Build the CTEs for the cosine similarity of all item pairs that share a user.

    The result includes self-pairs and a ``sort_key`` column for ranking.
    """
    return f"""
{name}_cells AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n
    FROM (SELECT DISTINCT user_id, item_id FROM {visits})),
{name} AS (
    SELECT a.item_id, b.item_id AS neighbor_id, count(*) AS shared, a.n * b.n AS sizes,
        shared * shared / sizes AS sort_key, sqrt(sort_key) AS similarity
    FROM {name}_cells a JOIN {name}_cells b USING (user_id)
    GROUP BY a.item_id, b.item_id, a.n, b.n)"""


WEIGHTED_COSINES = f"""
cosines_cells AS (
    SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY item_id)) AS norm
    FROM (
        SELECT user_id, item_id, avg(interaction) AS weight
        FROM clean WHERE {USABLE_INTERACTION} GROUP BY ALL)),
cosines AS (
    SELECT a.item_id, b.item_id AS neighbor_id,
        sum(a.weight * b.weight) / (any_value(a.norm) * any_value(b.norm)) AS similarity,
        round(similarity, 12) AS sort_key
    FROM cosines_cells a JOIN cosines_cells b USING (user_id)
    WHERE a.weight > 0 AND b.weight > 0 GROUP BY a.item_id, b.item_id)"""


def nearest(name: str = "nearest", similarities: str = "cosines") -> str:
    """Build a CTE with each item's ten nearest neighbours, excluding the item itself."""
    return f"""
{name} AS (
    SELECT *, (row_number() OVER (
        PARTITION BY item_id ORDER BY sort_key DESC, neighbor_id))::INT AS neighbor_rank
    FROM {similarities} WHERE item_id <> neighbor_id QUALIFY neighbor_rank <= 10)"""


def padded_neighbors_ctes(top_n: int = 10) -> str:
    """Build the CTEs for each item's ``top_n`` neighbours, scoring pairs missing from ``cosines`` as zero."""
    return f"""
trained_items AS (SELECT DISTINCT item_id FROM cosines_cells),
padded AS (
    SELECT a.item_id,
        (row_number() OVER (
            PARTITION BY a.item_id ORDER BY coalesce(sort_key, 0) DESC, b.item_id))::INT AS neighbor_rank,
        b.item_id AS neighbor_id, coalesce(similarity, 0) AS similarity
    FROM trained_items a CROSS JOIN trained_items b
    LEFT JOIN cosines c ON c.item_id = a.item_id AND c.neighbor_id = b.item_id
    QUALIFY neighbor_rank <= {top_n})"""


def seeds(requests: str = "rec_requests") -> str:
    """Build the CTEs that explode request item IDs (``asked``) and filter them to catalog items (``seeds``)."""
    return f"""
asked AS (
    SELECT query_id, unnest(item_ids) AS item_id, generate_subscripts(item_ids, 1) AS seed_pos
    FROM {requests}),
seeds AS (SELECT * FROM asked SEMI JOIN catalog USING (item_id))"""


def hybrid(top_n: int = 10) -> str:
    """Build the CTEs that rank ``hybrid_candidates`` for ``seeds`` and keep the ``top_n`` per request."""
    return f"""{padded_neighbors_ctes(top_n)},
hybrid_candidates AS (
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY place))::INT AS rec_rank, item_id
    FROM (
        SELECT query_id, neighbor_id AS item_id, min([seed_pos, neighbor_rank]) AS place
        FROM seeds JOIN padded USING (item_id) GROUP BY query_id, neighbor_id)
    ANTI JOIN seeds USING (query_id, item_id)),
hybrid AS (SELECT * FROM hybrid_candidates WHERE rec_rank <= {top_n})"""


LABEL_COUNTS = f"""{ITEM_LABELS},
label_counts AS (
    SELECT attribute, label, count(*) AS n FROM clean JOIN item_labels USING (item_id) GROUP BY ALL)"""


def attribute(top_n: int = 5) -> str:
    """Build the attribute model CTEs for ``seeds``: ``profiles``, candidate ``scores`` and recommendations."""
    return f"""{LABEL_COUNTS},
profiles AS (
    SELECT query_id, label, count(*)::DOUBLE AS weight
    FROM seeds JOIN item_labels USING (item_id) JOIN label_counts USING (attribute, label) GROUP BY ALL),
scores AS (
    SELECT query_id, item_id, coalesce(sum(weight), 0) AS score, min(label) AS first_label
    FROM (SELECT DISTINCT query_id FROM seeds)
    CROSS JOIN (SELECT DISTINCT item_id, label FROM item_labels SEMI JOIN label_counts USING (label))
    LEFT JOIN profiles USING (query_id, label)
    ANTI JOIN seeds USING (query_id, item_id)
    GROUP BY ALL),
attribute AS (
    SELECT query_id,
        (row_number() OVER (
            PARTITION BY query_id ORDER BY score DESC, first_label, item_id))::INT AS rec_rank,
        item_id, score
    FROM scores QUALIFY rec_rank <= {top_n})"""


CLEAN = f"{clean_visits_ctes()}, {CATALOG}, {USER_DIRECTORY}"

ITEM_COUNTS = (
    "item_counts AS (SELECT item_id, count(*) AS visit_count FROM clean GROUP BY ALL)"
)

TRANSITIONS = """
transitions AS (
    SELECT a.item_id, b.item_id AS next_id,
        count(*) / sum(count(*)) OVER (PARTITION BY a.item_id) AS probability
    FROM clean a JOIN clean b ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.pos + 1 = b.pos
    GROUP BY a.item_id, b.item_id)"""
