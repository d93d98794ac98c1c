-- Typed title changes from the valid catalogue lines; titles keep their commas.
WITH msgs AS (SELECT DISTINCT seq, ingest_ts, line FROM title_lines),
f AS (
    SELECT *, len(string_split(line, ',')) AS n,
           split_part(line, ',', 1) AS a, split_part(line, ',', 2) AS b,
           CASE WHEN len(string_split(line, ',')) >= 3
                THEN substr(line, length(split_part(line, ',', 1)) + length(split_part(line, ',', 2)) + 3) END AS title
    FROM msgs
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(a, '-?[0-9]+') THEN TRY_CAST(a AS INTEGER) END AS movie_id,
           CASE WHEN regexp_full_match(b, '-?[0-9]+') THEN TRY_CAST(b AS INTEGER) END AS release_year
    FROM f
), classified AS (
    SELECT *, CASE WHEN line IS NULL OR line = '' THEN 'empty'
                   WHEN n < 3 THEN 'too_few_fields'
                   WHEN movie_id IS NULL OR release_year IS NULL THEN 'bad_integer'
                   WHEN title = '' THEN 'empty_title' END AS reject_reason
    FROM typed
)
SELECT seq, ingest_ts, movie_id, release_year, title FROM classified WHERE reject_reason IS NULL
