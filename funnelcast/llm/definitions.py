"""DuckDB reference SQL that defines the results of the exact queries, over views named after the input tables.

It is written for clarity and compares all pairs of texts that share a shingle or term, so it suits small tables only.
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT
        row_number() OVER () AS document,
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
numbered AS MATERIALIZED (SELECT *, len(words) AS n_words FROM worded),
placed AS (SELECT document, n_words, unnest(words) AS word, unnest(range(n_words)) AS place FROM numbered),
shingles AS MATERIALIZED (
    SELECT DISTINCT
        document,
        concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w)
            AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY document ORDER BY place)
    QUALIFY place = 0 OR place + 5 <= n_words
),
sizes AS MATERIALIZED (
    SELECT document, doc_id, count(shingle) AS n_shingles
    FROM numbered LEFT JOIN shingles USING (document)
    GROUP BY document, doc_id
),
shared AS (
    SELECT a.document AS one, b.document AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.document, b.document
),
links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.document = one JOIN sizes b ON b.document = other
    WHERE 100 * n_shared >= 75 * (a.n_shingles + b.n_shingles - n_shared)
),
reachable(document, reached_id) AS (
    SELECT document, doc_id FROM sizes
    UNION
    SELECT other, reached_id FROM reachable JOIN links ON document = one
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id
FROM sizes JOIN reachable USING (document)
GROUP BY document, doc_id, n_shingles
"""

BEST_BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL
    SELECT false, item_id, text FROM benchmark
),
numbered AS MATERIALIZED (SELECT row_number() OVER () AS number, * FROM texts),
occurrences AS (
    SELECT number, is_document, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM numbered
),
bags AS MATERIALIZED (SELECT number, is_document, id, term, count(*) AS repeats FROM occurrences GROUP BY ALL),
lengths AS MATERIALIZED (SELECT number, sum(repeats) AS length FROM bags WHERE is_document GROUP BY number),
corpus AS MATERIALIZED (SELECT count(*) AS n_docs, sum(length) AS n_terms FROM lengths),
norms AS (SELECT number, 100 - 75 + (75 * length * n_docs) // n_terms AS norm FROM lengths, corpus),
rarities AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS rarity
    FROM bags, corpus
    WHERE is_document
    GROUP BY term, n_docs
),
scores AS (
    SELECT
        item.number AS item,
        item.id AS item_id,
        doc.id AS doc_id,
        sum(item.repeats * rarity * ((1000000000 * doc.repeats) // (1000 * doc.repeats + 8 * norm)))::BIGINT AS score
    FROM bags item
    JOIN bags doc ON doc.term = item.term AND doc.is_document AND NOT item.is_document
    JOIN rarities ON rarities.term = doc.term
    JOIN norms ON norms.number = doc.number
    GROUP BY item.number, item.id, doc.number, doc.id
)
SELECT item_id, (row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""
