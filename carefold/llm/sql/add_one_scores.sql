-- uses: document_words
-- The columns of text_likelihoods that do not depend on learnt weights.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(lowered, ' ')) AS token
    FROM document_words JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(seen) AS n_known,
    train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM totals, tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out, train_tokens
