WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id, text FROM benchmark
), uses AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           )) AS term
    FROM texts
), counts AS (
    SELECT doc_id, term, count(*) AS tf,
           sum(count(*)) OVER (PARTITION BY doc_id) AS n_terms,
           count(*) OVER (PARTITION BY term) AS df
    FROM uses
    WHERE doc_id IS NOT NULL
    GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_uses FROM counts
), scores AS (
    SELECT item_id, doc_id, sum(
               floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n_terms * n_documents // n_uses)))
           )::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM uses WHERE item_id IS NOT NULL)
    JOIN counts USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank,
       doc_id,
       score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
