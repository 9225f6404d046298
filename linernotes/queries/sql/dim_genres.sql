SELECT row_number() OVER (ORDER BY genre_name) - 1 AS stg_genre_id, genre_name
FROM (SELECT DISTINCT genre_name FROM {{description_tags}})
