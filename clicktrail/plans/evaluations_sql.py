"""The evaluation queries in DuckDB SQL."""

from clicktrail.functions.times import WEEK
from clicktrail.plans.inputs import RELEASE_CUTOFFS, TRAINING_END
from clicktrail.plans.inputs_sql import (
    CATALOG,
    CLEAN,
    ITEM_COUNTS,
    WEIGHTED_COSINES,
    attribute,
    cases,
    clean_visits_ctes,
    cosines,
    hybrid,
    seeds,
    sessions,
    utc_date,
)

_EVALUATION_INPUTS = f"{CLEAN}, {cases()}, {seeds('cases')}"

_SESSION_CASES = f"""
cases AS MATERIALIZED (
    SELECT row_number() OVER () AS query_id, session_id, user_id, ids[:-2] AS item_ids, ids[-1] AS target
    FROM sessions), {seeds("cases")}"""

_HIT_RATE = (
    "count(target_rank) AS hits, count(*) AS total, hits / nullif(total, 0) AS hit_rate"
)


def _scored_cases_sql(model: str) -> str:
    return f"""(
    SELECT '{model}' AS model_name, query_id, session_id, user_id, target, len(item_ids) AS n_seeds,
        coalesce(string_agg(item_id, ',' ORDER BY rec_rank), '') AS recommended,
        min(rec_rank) FILTER (item_id = target) AS target_rank
    FROM cases LEFT JOIN {model} USING (query_id) GROUP BY ALL)"""


def model_hit_rates_sql(attribute_top_n: int, hybrid_top_n: int) -> str:
    """Build the trailing CTEs and SELECT that compute the attribute and hybrid models' hit rates.

    The enclosing statement must already define ``clean``, ``catalog``, ``cases`` and their ``seeds``.
    """
    return f"""{attribute(attribute_top_n)}, {cosines()}, {hybrid(hybrid_top_n)}
SELECT 'attribute' AS model_name, {attribute_top_n} AS top_n, {_HIT_RATE} FROM {_scored_cases_sql("attribute")}
UNION ALL SELECT 'hybrid', {hybrid_top_n}, {_HIT_RATE} FROM {_scored_cases_sql("hybrid")}"""


HOLDOUT_SPLIT = f"""
WITH {cases()}
SELECT session_id, user_id, array_to_string(item_ids, ',') AS seeds, len(item_ids)::INT AS n_seeds, target
FROM cases"""

EVALUATE_ATTRIBUTE_MODEL = f"""
WITH {_EVALUATION_INPUTS}, {attribute()} SELECT 5 AS top_n, {_HIT_RATE} FROM {_scored_cases_sql("attribute")}"""

EVALUATE_HYBRID_MODEL = f"""
WITH {_EVALUATION_INPUTS}, {cosines()}, {hybrid()} SELECT 10 AS top_n, {_HIT_RATE} FROM {_scored_cases_sql("hybrid")}"""

EVALUATE_HYBRID_WEIGHTED = f"""
WITH {_EVALUATION_INPUTS}, {WEIGHTED_COSINES}, {hybrid()} SELECT 10 AS top_n, {_HIT_RATE} FROM {_scored_cases_sql("hybrid")}"""

SESSION_HITS = f"""
WITH {_EVALUATION_INPUTS}, {attribute()}, {cosines()}, {hybrid()}
SELECT model_name, session_id, user_id, target, recommended, target_rank IS NOT NULL AS hit
FROM ({_scored_cases_sql("attribute")} UNION ALL {_scored_cases_sql("hybrid")})"""

ATTRIBUTE_TARGET_RANK = f"""
WITH {_EVALUATION_INPUTS}, {attribute()},
standings AS (
    SELECT query_id, item_id AS target, score AS target_score,
        rank() OVER (PARTITION BY query_id ORDER BY score DESC) - 1 AS n_above,
        count(*) OVER (PARTITION BY query_id, score) - 1 AS n_tied
    FROM scores),
sizes AS (SELECT query_id, count(*) AS n FROM scores GROUP BY query_id)
SELECT session_id, user_id, target, coalesce(n, 0) AS n_candidates, target_score, n_above, n_tied
FROM cases LEFT JOIN sizes USING (query_id) LEFT JOIN standings USING (query_id, target)"""

_METRICS = " UNION ALL ".join(
    f"""
SELECT '{model}' AS model_name, {cutoff} AS cutoff, count(*) FILTER (target_rank <= {cutoff}) AS hits,
    count(*) AS total, hits / nullif(total, 0) AS hit_rate,
    avg(if(target_rank <= {cutoff}, 1 / target_rank, 0)) AS mrr
FROM {_scored_cases_sql(model)}"""
    for model in ("attribute", "hybrid", "popular")
    for cutoff in (1, 5, 10)
)

MODEL_COMPARISON = f"""
WITH {_EVALUATION_INPUTS}, {attribute(10)}, {cosines()}, {hybrid()}, {ITEM_COUNTS},
popular AS (
    SELECT query_id, item_id,
        row_number() OVER (PARTITION BY query_id ORDER BY visit_count DESC, item_id) AS rec_rank
    FROM cases CROSS JOIN item_counts ANTI JOIN asked USING (query_id, item_id) QUALIFY rec_rank <= 10)
{_METRICS}"""

TEMPORAL_HOLDOUT_EVALUATION = f"""
WITH {clean_visits_ctes(where=f"unix_ts < {TRAINING_END}")}, {clean_visits_ctes("later", f"unix_ts >= {TRAINING_END}")},
{CATALOG}, {sessions(clean="later")}, {_SESSION_CASES}, {model_hit_rates_sql(5, 5)}"""

HIT_RATE_BY_SEGMENT = f"""
WITH {_EVALUATION_INPUTS}, {cosines()}, {hybrid()},
segments AS (
    SELECT target_rank, unnest(['country', 'target_category', 'seed_count']) AS segment_kind,
        unnest([country, category, if(n_seeds = 1, '1', if(n_seeds <= 4, '2-4', '5+'))]) AS segment
    FROM {_scored_cases_sql("hybrid")} scored
    LEFT JOIN directory ON directory.user_id = try_cast(regexp_extract(scored.user_id, '^[0-9]+$') AS BIGINT)
    LEFT JOIN catalog ON item_id = target)
SELECT segment_kind, segment, {_HIT_RATE} FROM segments GROUP BY segment_kind, segment"""

RECOMMENDATION_COVERAGE = f"""
WITH {CLEAN}, {seeds()}, {attribute()}, {cosines()}, {hybrid()},
shown AS (
    SELECT 'attribute' AS model_name, category, item_id, count(query_id) AS exposure
    FROM catalog LEFT JOIN attribute USING (item_id) GROUP BY ALL
    UNION ALL
    SELECT 'hybrid', category, item_id, count(query_id)
    FROM catalog LEFT JOIN hybrid USING (item_id) GROUP BY ALL),
compared AS (
    SELECT a.model_name, a.category, a.item_id, a.exposure, sum(abs(a.exposure - b.exposure)) AS differences
    FROM shown a JOIN shown b ON a.model_name = b.model_name AND a.category IS NOT DISTINCT FROM b.category
    GROUP BY ALL)
SELECT model_name, category, count(*) AS n_items, count(*) FILTER (exposure > 0) AS n_shown,
    sum(exposure)::BIGINT AS exposures, sum(differences) / nullif(2 * n_items * exposures, 0) AS gini
FROM compared GROUP BY model_name, category"""

RUN_ALL_STAGES = (
    f"WITH {CLEAN}, {sessions()}, {_SESSION_CASES}, {model_hit_rates_sql(5, 10)}"
)


def _trial_hits_sql(release_version: int, model_version: int) -> str:
    """Build the subquery for the hit rate of ``model_version`` in the evaluation week of ``release_version``."""
    cutoff_ts = RELEASE_CUTOFFS[release_version - 1]
    received_ts = "epoch_us(received_at) // 1000000"
    return f"""(
WITH {clean_visits_ctes(where=f"{received_ts} < {RELEASE_CUTOFFS[model_version - 1]}")},
{clean_visits_ctes("later", f"{received_ts} >= {cutoff_ts} AND {received_ts} < {cutoff_ts + WEEK} AND unix_ts >= {cutoff_ts}")},
{CATALOG}, {sessions(clean="later")}, {_SESSION_CASES}, {cosines()}, {hybrid()}
SELECT {release_version} AS version_no, {model_version} AS trained, {utc_date(f"{cutoff_ts}::BIGINT")} AS cut_date, {_HIT_RATE}
FROM {_scored_cases_sql("hybrid")})"""


_VERSIONS = range(1, len(RELEASE_CUTOFFS) + 1)

RELEASE_RETRAINED_MODEL = f"""
WITH RECURSIVE trials AS MATERIALIZED (
    SELECT * FROM ({" UNION ALL ".join(_trial_hits_sql(release, version) for release in _VERSIONS for version in _VERSIONS[:release])})),
decisions AS (
    SELECT version_no, cut_date, total, hits, NULL::BIGINT AS live_hits, true AS promoted, 1 AS live_version
    FROM trials WHERE version_no = 1
    UNION ALL
    SELECT own.version_no, own.cut_date, own.total, own.hits, live.hits, own.hits > live.hits,
        if(own.hits > live.hits, own.version_no, decisions.live_version)
    FROM decisions
    JOIN trials own ON own.version_no = decisions.version_no + 1 AND own.trained = own.version_no
    JOIN trials live ON live.version_no = own.version_no AND live.trained = decisions.live_version)
SELECT * FROM decisions"""
