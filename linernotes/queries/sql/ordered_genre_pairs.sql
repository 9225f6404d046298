-- The genre permutations without their surrogate id.
SELECT stg_genre_id, related_stg_genre_id FROM {{unordered_genre_pairs}}
UNION ALL
SELECT related_stg_genre_id, stg_genre_id FROM {{unordered_genre_pairs}}
