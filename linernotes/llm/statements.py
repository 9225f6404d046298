"""Independent DuckDB reference implementations of the corpus queries, where expressible in SQL."""

# All columns of ``language_model_scores`` except the Katz score.
ADD_ONE_SCORES_SQL = r"""
WITH checksums AS (
    SELECT doc_id, text, row_number() OVER () AS row, xor(4294967295, list_reduce(
        flatten([[ascii(d), 0, 0, 0, 0, 0, 0, 0] FOR d IN split(doc_id::TEXT, '')])::BIGINT[],
        lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
        4294967295
    )) AS crc32
    FROM documents
), tokens AS MATERIALIZED (
    SELECT row, doc_id, coalesce(crc32 % 7 = 2, false) AS held_out, unnest(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) || [' end']) AS token
    FROM checksums
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row, doc_id, held_out, n
"""
