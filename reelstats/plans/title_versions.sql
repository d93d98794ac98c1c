-- Every distinct title change as a numbered version with its validity interval.
WITH msgs AS (SELECT DISTINCT * FROM title_changes)
SELECT movie_id, (row_number() OVER w)::INT AS version, title, release_year,
       ingest_ts AS valid_from, lead(ingest_ts) OVER w AS valid_to
FROM msgs WINDOW w AS (PARTITION BY movie_id ORDER BY ingest_ts, seq)
