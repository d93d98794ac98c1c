-- Current titles carried by two or more movies.
WITH cur AS (
    SELECT movie_id, title FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY ingest_ts DESC, seq DESC) AS rn
        FROM title_changes) WHERE rn = 1
)
SELECT title, count(*)::BIGINT AS movie_count, list_sort(list(movie_id)) AS movie_ids
FROM cur GROUP BY title HAVING count(*) >= 2
