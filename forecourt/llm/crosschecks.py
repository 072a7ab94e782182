"""Independent DuckDB reference queries for the results that SQL can compute exactly.

They favour clarity over scalability. The tests compare the Spark jobs' output against them.
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS a_id, b.doc_id AS b_id, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a_id, b_id
    FROM common JOIN sizes a ON a.doc_id = a_id JOIN sizes b ON b.doc_id = b_id
    WHERE 100 * common.n >= 75 * (a.n + b.n - common.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b_id FROM reached JOIN links ON a_id = other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE doc_id IS NULL AND words != []
), windows AS (
    SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS place, unnest(
        [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
    ) AS run
    FROM split JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 10)
), occurrences AS (
    SELECT d.doc_id, i.item_id, d.width, d.place, d.place - i.place AS diagonal,
        d.place - row_number() OVER (PARTITION BY d.doc_id, i.item_id, d.place - i.place
                                     ORDER BY d.place) AS stretch
    FROM windows d JOIN windows i USING (run)
    WHERE d.doc_id IS NOT NULL AND i.doc_id IS NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT *, unnest(range(place, place + width)) AS word FROM occurrences) GROUP BY doc_id
), longest AS (
    SELECT doc_id, max(n) AS n FROM (
        SELECT doc_id, count(*) + width - 1 AS n
        FROM occurrences GROUP BY doc_id, item_id, width, diagonal, stretch
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated, coalesce(n, 0) AS longest_match
FROM split LEFT JOIN hits USING (doc_id) LEFT JOIN longest USING (doc_id)
WHERE doc_id IS NOT NULL
"""
