"""The neighbour and graph queries in DuckDB SQL."""

from clicktrail.plans.inputs_sql import (
    CLEAN,
    IS_COMPLETE_VISIT,
    ITEM_COUNTS,
    ITEM_LABELS,
    RECEIVED_BEFORE_LAST_BATCH,
    RECEIVED_IN_TRAINING,
    TRANSITIONS,
    clean_visits_ctes,
    cosines,
    nearest,
    padded_neighbors_ctes,
)

ITEM_NEIGHBORS = (
    f"WITH {CLEAN}, {cosines()}, {padded_neighbors_ctes()} SELECT * FROM padded"
)

ERASE_DEPARTED_USERS = f"""
WITH {CLEAN}, {clean_visits_ctes("remaining", where="user_id IN (SELECT user_id FROM viewers)")},
{cosines(visits="remaining")}, {padded_neighbors_ctes()},
lists AS (SELECT item_id, string_agg(neighbor_id, ',' ORDER BY neighbor_rank) AS ids FROM padded GROUP BY item_id),
marked AS (SELECT *, user_id IN (SELECT user_id FROM viewers) AS stays FROM clean)
SELECT item_id, count(*) FILTER (NOT stays) AS visits_erased,
    count(DISTINCT user_id) FILTER (NOT stays) AS users_erased, count(DISTINCT user_id) FILTER (stays) AS users_left,
    coalesce(any_value(ids), '') AS neighbors
FROM marked LEFT JOIN lists USING (item_id) GROUP BY item_id"""

RECENT_HISTORY_NEIGHBORS = f"""
WITH {CLEAN},
recent AS (
    SELECT user_id, item_id FROM clean GROUP BY user_id, item_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY max([unix_ts, event_seq]) DESC) <= 50),
{cosines(visits="recent")}, {nearest()}
SELECT item_id, neighbor_rank, neighbor_id, shared AS shared_users, similarity FROM nearest"""

PURCHASE_ITEM_NEIGHBORS = f"""
WITH bought AS (
    SELECT o_custkey AS user_id, l_partkey AS item_id FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL),
{cosines(visits="bought")}, {nearest()}
SELECT item_id, neighbor_rank, neighbor_id, shared AS shared_buyers, similarity FROM nearest"""

COLD_ITEM_NEIGHBORS = f"""
WITH {CLEAN}, {ITEM_COUNTS}, {ITEM_LABELS},
cold AS (SELECT * FROM item_labels ANTI JOIN item_counts USING (item_id)),
warm AS (SELECT * FROM item_labels JOIN item_counts USING (item_id))
SELECT cold.item_id,
    (row_number() OVER (
        PARTITION BY cold.item_id
        ORDER BY count(*) DESC, visit_count DESC, warm.item_id))::INT AS neighbor_rank,
    warm.item_id AS neighbor_id, count(*)::INT AS n_equal
FROM cold JOIN warm USING (attribute, label)
GROUP BY cold.item_id, warm.item_id, visit_count QUALIFY neighbor_rank <= 5"""

NEIGHBOR_DRIFT = f"""
WITH {CLEAN}, {cosines()}, {nearest()},
{clean_visits_ctes("old_clean", RECEIVED_IN_TRAINING)}, {cosines("old_cosines", "old_clean")},
{nearest("old_nearest", "old_cosines")},
old_lists AS (SELECT item_id, list(neighbor_id ORDER BY neighbor_rank) AS olds FROM old_nearest GROUP BY ALL),
new_lists AS (SELECT item_id, list(neighbor_id ORDER BY neighbor_rank) AS news FROM nearest GROUP BY ALL)
SELECT item_id, coalesce(len(olds), 0)::INT AS n_old, coalesce(len(news), 0)::INT AS n_new,
    coalesce(len(list_intersect(olds, news)), 0)::INT AS n_common, olds[1] AS old_top, news[1] AS new_top
FROM (SELECT item_id FROM clean UNION SELECT item_id FROM old_clean)
LEFT JOIN old_lists USING (item_id) LEFT JOIN new_lists USING (item_id)"""

INCREMENTAL_ITEM_SIMILARITY = f"""
WITH complete AS (SELECT * FROM visits WHERE {IS_COMPLETE_VISIT}),
earlier AS (SELECT * FROM complete WHERE {RECEIVED_BEFORE_LAST_BATCH}),
{cosines("later_cosines", "complete")}, {cosines("earlier_cosines", "earlier")}
SELECT item_id AS item_a, neighbor_id AS item_b, coalesce(e.shared, 0) AS shared_before,
    l.shared AS shared_users, l.similarity
FROM later_cosines l LEFT JOIN earlier_cosines e USING (item_id, neighbor_id)
WHERE item_id < neighbor_id AND l.shared >= 2"""

COVISIT_RULES = f"""
WITH {CLEAN}, {ITEM_COUNTS},
members AS (
    SELECT user_id, session_id, item_id FROM clean JOIN item_counts USING (item_id) WHERE visit_count >= 10),
antecedents AS (
    SELECT *, count(*) OVER (PARTITION BY ids) AS n_given FROM (
        SELECT user_id, session_id, [item_id] AS ids FROM members
        UNION ALL
        SELECT user_id, session_id, [a.item_id, b.item_id]
        FROM members a JOIN members b USING (user_id, session_id) WHERE a.item_id < b.item_id))
SELECT array_to_string(ids, ',') AS antecedent, item_id AS consequent, count(*) AS n_sessions,
    n_sessions / n_given AS confidence,
    confidence * (SELECT count(*) FROM clean WHERE pos = 1) / visit_count AS lift
FROM antecedents JOIN members USING (user_id, session_id) JOIN item_counts USING (item_id)
WHERE NOT list_contains(ids, item_id)
GROUP BY ids, item_id, n_given, visit_count HAVING count(*) >= 10 AND 5 * count(*) >= n_given"""

_IMPORTANCE_STEPS = ",".join(
    f"""
scores_{step + 1} AS MATERIALIZED (
    SELECT item_id, n, 0.15 / n + 0.85 * (coalesce(flow, 0) + coalesce(
        (SELECT sum(score) FROM scores_{step} ANTI JOIN transitions USING (item_id)), 0) / n) AS score
    FROM scores_0 LEFT JOIN (
        SELECT next_id AS item_id, sum(score * probability) AS flow
        FROM scores_{step} JOIN transitions USING (item_id) GROUP BY next_id) USING (item_id))"""
    for step in range(20)
)

ITEM_IMPORTANCE = f"""
WITH {CLEAN}, {ITEM_COUNTS}, {TRANSITIONS},
scores_0 AS (SELECT item_id, count(*) OVER () AS n, 1 / n AS score FROM item_counts), {_IMPORTANCE_STEPS}
SELECT item_id, score FROM scores_20"""

ITEM_CLUSTERS = f"""
WITH RECURSIVE {CLEAN}, {cosines()},
links AS (SELECT * FROM cosines WHERE shared >= 2 AND 100 * shared * shared >= 9 * sizes),
connected(item_id, other_id) AS (
    SELECT DISTINCT item_id, item_id FROM clean
    UNION
    SELECT connected.item_id, neighbor_id FROM connected JOIN links ON other_id = links.item_id)
SELECT item_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM connected GROUP BY item_id"""

NEIGHBOR_REACHABILITY = f"""
WITH RECURSIVE {CLEAN}, {ITEM_COUNTS}, {cosines()}, {nearest()},
starts AS (
    SELECT item_id FROM item_counts JOIN catalog USING (item_id) WHERE category IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY visit_count DESC, item_id) = 1),
walks(item_id, hops, start_id) AS (
    SELECT item_id, 0, item_id FROM starts
    UNION
    SELECT neighbor_id, hops + 1, start_id FROM walks JOIN nearest USING (item_id) WHERE hops < 10)
SELECT item_id, hops, start_id FROM catalog LEFT JOIN walks USING (item_id)
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY hops, start_id) = 1"""

RANDOM_WALK_NEIGHBORS = f"""
WITH RECURSIVE {CLEAN}, {cosines()}, {nearest()},
moves AS (
    SELECT item_id, neighbor_id, similarity / sum(similarity) OVER (PARTITION BY item_id) AS chance
    FROM nearest),
walks(item_id, neighbor_id, steps, worth) AS (
    SELECT item_id, neighbor_id, 1, chance / 2 FROM moves
    UNION ALL
    SELECT walks.item_id, moves.neighbor_id, steps + 1, worth * chance / 2
    FROM walks JOIN moves ON walks.neighbor_id = moves.item_id WHERE steps < 3)
SELECT item_id,
    (row_number() OVER (
        PARTITION BY item_id ORDER BY round(sum(worth), 9) DESC, neighbor_id))::INT AS neighbor_rank,
    neighbor_id, sum(worth) AS score
FROM walks WHERE item_id <> neighbor_id GROUP BY item_id, neighbor_id QUALIFY neighbor_rank <= 10"""

APPROX_SIMILAR_USERS = f"""
WITH {CLEAN},
cells AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM (SELECT DISTINCT user_id, item_id FROM clean)
    QUALIFY n >= 5)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_items,
    shared_items / (a.n + b.n - shared_items) AS jaccard
FROM cells a JOIN cells b USING (item_id) WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n, b.n HAVING jaccard >= 0.5"""
