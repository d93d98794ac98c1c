-- Typed votes from the valid raw CSV vote lines, one per message.
WITH msgs AS (SELECT DISTINCT seq, ingest_ts, line FROM vote_lines),
f AS (SELECT *, string_split(line, ',') AS p FROM msgs),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(p[1], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try(make_date(split_part(p[1], '-', 1)::BIGINT, split_part(p[1], '-', 2)::BIGINT,
                                   split_part(p[1], '-', 3)::BIGINT)) END AS vote_date,
           CASE WHEN regexp_full_match(p[2], '-?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END AS movie_id,
           CASE WHEN regexp_full_match(p[3], '-?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS user_id,
           CASE WHEN regexp_full_match(p[4], '-?[0-9]+') THEN TRY_CAST(p[4] AS INTEGER) END AS rating
    FROM f
), classified AS (
    SELECT *, CASE WHEN line IS NULL OR line = '' THEN 'empty'
                   WHEN len(p) < 4 THEN 'too_few_fields'
                   WHEN vote_date IS NULL THEN 'bad_date'
                   WHEN movie_id IS NULL OR user_id IS NULL OR rating IS NULL THEN 'bad_integer' END AS reject_reason
    FROM typed
)
SELECT seq, ingest_ts, vote_date, movie_id, user_id, rating FROM classified WHERE reject_reason IS NULL
