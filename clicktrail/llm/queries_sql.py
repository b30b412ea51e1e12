"""DuckDB SQL reference implementations of the corpus queries."""


def crc32(text_expr: str) -> str:
    """Build a SQL expression for the CRC-32 of UTF-8 text. DuckDB has no built-in, so it is computed bit by bit."""
    bits = f"list_transform(range(8 * strlen({text_expr})), lambda i: get_bit(encode({text_expr})::BIT, xor(i, 7)::INT)::BIGINT)"
    reducer = "lambda crc, fed: xor(crc >> 1, (xor(crc, fed) & 1) * 3988292384)"
    return f"xor(list_reduce(list_prepend(4294967295, {bits}), {reducer}), 4294967295)"


LOWERED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_LIKE_SAMPLE = rf"""
WITH words AS MATERIALIZED (
    SELECT doc_id, in_target, unnest(regexp_extract_all({LOWERED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM (SELECT doc_id, false AS in_target, text FROM documents UNION ALL SELECT NULL, true, text FROM benchmark)
),
buckets AS MATERIALIZED (SELECT word, {crc32("word")} % 10000 AS bucket FROM (SELECT DISTINCT word FROM words)),
counts AS (
    SELECT bucket, count_if(in_target)::DOUBLE AS t, count_if(NOT in_target)::DOUBLE AS s
    FROM words JOIN buckets USING (word)
    GROUP BY bucket
),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
),
weighed AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
        (('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT::DOUBLE + 0.5) / 4294967296 AS uniform
    FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN buckets USING (word) LEFT JOIN gains USING (bucket)
    GROUP BY doc_id
),
scored AS (
    SELECT *, weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score, n_features >= 20 AS eligible FROM weighed
),
placed AS (SELECT *, row_number() OVER (ORDER BY eligible DESC, score DESC, doc_id) AS place FROM scored)
SELECT doc_id, n_features, weight, score, CASE WHEN 10 * place <= count_if(eligible) OVER () THEN place END AS rank
FROM placed
"""

NEAR_COPIES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
),
shingles AS (
    SELECT DISTINCT
        doc_id, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT doc_a, doc_b
    FROM shared JOIN sizes a ON a.doc_id = doc_a JOIN sizes b ON b.doc_id = doc_b
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, doc_b FROM reached JOIN links ON doc_a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
