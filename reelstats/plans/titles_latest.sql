-- The current catalogue: the latest change per movie by arrival.
SELECT movie_id, release_year, title FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY ingest_ts DESC, seq DESC) AS rn
    FROM title_changes) WHERE rn = 1
