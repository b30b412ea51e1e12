"""The recommendation queries in DuckDB SQL."""

from clicktrail.plans.inputs_sql import (
    CATALOG,
    CLEAN,
    ITEM_COUNTS,
    LABEL_COUNTS,
    TRANSITIONS,
    WEIGHTED_COSINES,
    attribute,
    cosines,
    hybrid,
    nearest,
    padded_neighbors_ctes,
    seeds,
    sessions,
)

_REQUEST_INPUTS = f"{CLEAN}, {seeds()}"


def _top_five_sql(key: str) -> str:
    return f"""
SELECT {key},
    (row_number() OVER (
        PARTITION BY {key} ORDER BY round(sum(similarity), 9) DESC, item_id))::INT AS rec_rank,
    item_id, sum(similarity) AS score
FROM votes ANTI JOIN seen USING ({key}, item_id) GROUP BY {key}, item_id QUALIFY rec_rank <= 5"""


def _summed_similarity_sql(key: str, source: str) -> str:
    return f"""
WITH {_REQUEST_INPUTS}, {cosines()}, {nearest()},
seen AS (SELECT DISTINCT {key}, item_id FROM {source}),
votes AS (
    SELECT {key}, neighbor_id AS item_id, similarity FROM seen JOIN nearest USING (item_id)
    WHERE neighbor_id IN (SELECT item_id FROM catalog))
{_top_five_sql(key)}"""


def _answers(model: str, ctes: str, extra_columns: str = "") -> str:
    return f"""(
WITH {ctes}
SELECT query_id, '{model}' AS model_name, {extra_columns}
    coalesce(string_agg(item_id, ',' ORDER BY rec_rank), '') AS recommended
FROM rec_requests LEFT JOIN {model} USING (query_id) GROUP BY query_id)"""


def _raw_input_ctes(where: str) -> str:
    return f"clean AS (SELECT * FROM visits WHERE {where}), {CATALOG}, {seeds()}"


RECOMMEND_FROM_RAW_VISITS = " UNION ALL ".join(
    _answers(model, f"{_raw_input_ctes(where)}, {ctes}")
    for model, where, ctes in (
        ("attribute", "true", attribute()),
        (
            "hybrid",
            "user_id IS NOT NULL AND item_id IS NOT NULL",
            f"{WEIGHTED_COSINES}, {hybrid()}",
        ),
    )
)

SERVE_STORED_MODELS = " UNION ALL ".join(
    _answers(model, f"{_REQUEST_INPUTS}, {ctes}", f"{top_n} AS top_n,")
    for top_n in (5, 10, 20)
    for model, ctes in (
        ("attribute", attribute(top_n)),
        ("hybrid", f"{cosines()}, {hybrid(top_n)}"),
    )
)

RECOMMEND_BY_ATTRIBUTES = (
    f"WITH {_REQUEST_INPUTS}, {attribute()} SELECT * FROM attribute"
)

RECOMMEND_HYBRID = (
    f"WITH {_REQUEST_INPUTS}, {cosines()}, {hybrid()} SELECT * FROM hybrid"
)

RECOMMEND_HYBRID_WEIGHTED = (
    f"WITH {_REQUEST_INPUTS}, {WEIGHTED_COSINES}, {hybrid()} SELECT * FROM hybrid"
)

REQUEST_PROFILES = f"WITH {_REQUEST_INPUTS}, {attribute()} SELECT * FROM profiles"

CONTENT_CANDIDATES = f"""
WITH {_REQUEST_INPUTS}, {LABEL_COUNTS},
combined AS (SELECT label, sum(n)::BIGINT AS n FROM label_counts GROUP BY label)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY min([seed_pos, place])))::INT AS pos,
    label, n
FROM seeds JOIN item_labels USING (item_id) JOIN combined USING (label) GROUP BY query_id, label, n"""

COLLABORATIVE_CANDIDATES = f"""
WITH {_REQUEST_INPUTS}, {cosines()}, {padded_neighbors_ctes()},
firsts AS (
    SELECT * FROM asked JOIN padded USING (item_id)
    QUALIFY row_number() OVER (PARTITION BY query_id, neighbor_id ORDER BY seed_pos) = 1)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY seed_pos, neighbor_rank))::INT AS pos,
    neighbor_id AS item_id, firsts.item_id AS seed_id, similarity
FROM firsts"""

RECOMMEND_BLENDED = f"""
WITH {_REQUEST_INPUTS}, {attribute(3)}, {cosines()}, {hybrid()},
entries AS (
    SELECT query_id, item_id, [1, rec_rank] AS place, 'content' AS origin FROM attribute
    UNION ALL SELECT query_id, item_id, [2, rec_rank], 'collaborative' FROM hybrid_candidates)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY min(place)))::INT AS rec_rank, item_id,
    arg_min(origin, place) AS origin
FROM entries GROUP BY query_id, item_id QUALIFY rec_rank <= 10"""

RECOMMEND_SUMMED_SIMILARITY = _summed_similarity_sql("query_id", "seeds")

RECOMMEND_FOR_USERS = _summed_similarity_sql("user_id", "clean")

RECOMMEND_WITH_FALLBACK = f"""
WITH {_REQUEST_INPUTS}, {cosines()}, {hybrid()}, {ITEM_COUNTS},
country_counts AS (
    SELECT country, item_id, count(*) AS visit_count FROM clean JOIN directory USING (user_id) GROUP BY ALL),
entries AS (
    SELECT query_id, item_id, [1, rec_rank] AS place, 'model' AS origin FROM hybrid
    UNION ALL
    SELECT query_id, item_id, [2, -visit_count], 'country'
    FROM rec_requests JOIN directory USING (user_id) JOIN country_counts USING (country)
    UNION ALL
    SELECT query_id, item_id, [3, -visit_count], 'overall' FROM rec_requests, item_counts)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY min(place), item_id))::INT AS rec_rank,
    item_id, arg_min(origin, place) AS origin
FROM entries SEMI JOIN catalog USING (item_id) ANTI JOIN asked USING (query_id, item_id)
GROUP BY query_id, item_id QUALIFY rec_rank <= 5"""

RECOMMEND_NEXT_ITEM = f"""
WITH {_REQUEST_INPUTS}, {TRANSITIONS},
anchors AS (
    SELECT query_id, arg_max(item_id, seed_pos) AS anchor_id
    FROM asked SEMI JOIN transitions USING (item_id) GROUP BY query_id),
followers AS (
    SELECT query_id, anchor_id, next_id AS item_id, probability
    FROM anchors JOIN transitions ON anchor_id = transitions.item_id)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY probability DESC, item_id))::INT AS rec_rank,
    item_id, anchor_id, probability
FROM followers SEMI JOIN catalog USING (item_id) ANTI JOIN asked USING (query_id, item_id)
QUALIFY rec_rank <= 5"""

RECOMMEND_BY_SIMILAR_SESSIONS = f"""
WITH {_REQUEST_INPUTS}, {sessions()},
members AS (
    SELECT recency, n_visits, unnest(ids) AS item_id
    FROM (SELECT *, row_number() OVER (ORDER BY start_ts DESC, user_id) AS recency FROM sessions)),
latest AS (SELECT * FROM members QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY recency) <= 100),
seen AS (
    SELECT *, count(*) OVER (PARTITION BY query_id) AS n_seeds
    FROM (SELECT DISTINCT query_id, item_id FROM asked WHERE item_id IS NOT NULL)),
pool AS (SELECT DISTINCT query_id, recency FROM seen JOIN latest USING (item_id)),
kept AS (
    SELECT query_id, recency, count(*) / sqrt(n_visits * n_seeds) AS similarity
    FROM pool JOIN members USING (recency) JOIN seen USING (query_id, item_id)
    GROUP BY query_id, recency, n_visits, n_seeds
    QUALIFY row_number() OVER (
        PARTITION BY query_id ORDER BY count(*) * count(*) / n_visits DESC, recency) <= 20),
votes AS (SELECT query_id, item_id, similarity FROM kept JOIN members USING (recency))
{_top_five_sql("query_id")}"""
