-- uses: document_words
-- DuckDB has no CRC-32, so a table held_out_ids names the documents that are not learnt from.
WITH tokens AS (
    SELECT doc_id, doc_id IN (FROM held_out_ids) AS held_out, unnest(lower_words || ['']) AS token
    FROM document_words
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT sum(c) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
