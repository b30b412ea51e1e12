"""DuckDB SQL equivalents of the training queries."""

from clicktrail.plans.inputs import PAIRING_LIMITS
from clicktrail.plans.inputs_sql import (
    CLEAN,
    ITEM_LABELS,
    LABEL_COUNTS,
    WEIGHTED_COSINES,
    cases,
    seeds,
)

TRAIN_ATTRIBUTE_MODEL = f"""
WITH {CLEAN}, {LABEL_COUNTS}
SELECT attribute, label AS row_label, label AS col_label, n, 1::DOUBLE AS probability FROM label_counts"""

TRAIN_HYBRID_MODEL = f"""
WITH {CLEAN}, {LABEL_COUNTS}, {WEIGHTED_COSINES}
SELECT 'user_item' AS matrix_name, count(DISTINCT user_id) AS n_rows, count(DISTINCT item_id) AS n_cols,
    count(*) FILTER (weight > 0) AS n_nonzero
FROM cosines_cells
UNION ALL
SELECT 'item_similarity', count(DISTINCT item_id), count(DISTINCT item_id), (SELECT count(*) FROM cosines)
FROM cosines_cells
UNION ALL
SELECT 'combined_labels', count(*), count(*), count(*) FROM (SELECT DISTINCT label FROM label_counts)"""

COMBINED_LABEL_MATRIX = f"""
WITH {CLEAN}, {LABEL_COUNTS}
SELECT label AS row_label, label AS col_label, sum(n)::BIGINT AS n FROM label_counts GROUP BY label"""

SESSION_LABEL_COOCCURRENCE = f"""
WITH {CLEAN}, {ITEM_LABELS},
labelled AS (SELECT * FROM clean JOIN item_labels USING (item_id))
SELECT attribute, a.label AS row_label, b.label AS col_label, count(*) AS n,
    n / sum(count(*)) OVER (PARTITION BY attribute, a.label) AS probability
FROM labelled a JOIN labelled b USING (user_id, session_id, attribute)
WHERE a.pos <> b.pos GROUP BY attribute, a.label, b.label"""

USER_ITEM_MATRIX = f"WITH {CLEAN}, {WEIGHTED_COSINES} SELECT user_id, item_id, weight FROM cosines_cells"

WEIGHTED_ITEM_SIMILARITY = f"""
WITH {CLEAN}, {WEIGHTED_COSINES} SELECT item_id, neighbor_id, similarity FROM cosines"""

SIMILARITY_FOOTPRINT = f"""
WITH {CLEAN}, {WEIGHTED_COSINES},
sized AS (SELECT user_id, item_id, count(*) OVER (PARTITION BY user_id) AS size FROM cosines_cells WHERE weight > 0),
pairs AS (
    SELECT min(a.size) AS size FROM sized a JOIN sized b USING (user_id)
    WHERE a.item_id < b.item_id GROUP BY a.item_id, b.item_id)
SELECT max_narrow,
    (SELECT count(DISTINCT user_id) FROM sized WHERE size > max_narrow) AS n_wide_users,
    (SELECT count(*) FROM sized WHERE size > max_narrow) AS n_wide_cells,
    (SELECT count(*) FROM pairs WHERE size <= max_narrow) AS n_listed_pairs,
    (SELECT count(*) FROM cosines) AS n_nonzero
FROM unnest({list(PAIRING_LIMITS)}) limits(max_narrow)"""

TARGET_SIMILARITY = f"""
WITH {CLEAN}, {WEIGHTED_COSINES}, {cases()}, {seeds("cases")}
SELECT session_id, user_id, target, arg_max(coalesce(similarity, 0), seed_pos) AS last_similarity,
    max(coalesce(similarity, 0)) AS best_similarity
FROM cases JOIN asked USING (query_id) LEFT JOIN cosines ON cosines.item_id = asked.item_id AND neighbor_id = target
GROUP BY query_id, session_id, user_id, target"""

REQUEST_FAMILIARITY = f"""
WITH {CLEAN}, {WEIGHTED_COSINES}
SELECT query_id, count(item_id) AS n_history, count(*) FILTER (list_contains(item_ids, item_id)) AS n_familiar,
    coalesce(sum(weight) FILTER (list_contains(item_ids, item_id)), 0) AS familiar_weight
FROM rec_requests LEFT JOIN cosines_cells USING (user_id) GROUP BY query_id"""
