-- Typed votes from the valid JSON vote messages.
WITH msgs AS (SELECT DISTINCT seq, ingest_ts, payload FROM vote_json),
f AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM msgs
), g AS (
    SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object FROM f
), typed AS (
    SELECT *,
           CASE WHEN is_object AND json_type(j, '$.date') = 'VARCHAR'
                     AND regexp_full_match(j ->> '$.date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try(make_date(split_part(j ->> '$.date', '-', 1)::BIGINT,
                                   split_part(j ->> '$.date', '-', 2)::BIGINT,
                                   split_part(j ->> '$.date', '-', 3)::BIGINT)) END AS vote_date,
           CASE WHEN is_object AND json_type(j, '$.movieId') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(j ->> '$.movieId' AS INTEGER) END AS movie_id,
           CASE WHEN is_object AND json_type(j, '$.userId') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(j ->> '$.userId' AS INTEGER) END AS user_id,
           CASE WHEN is_object AND json_type(j, '$.rating') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(j ->> '$.rating' AS INTEGER) END AS rating
    FROM g
), classified AS (
    SELECT *, CASE WHEN NOT is_object THEN 'malformed'
                   WHEN vote_date IS NULL OR movie_id IS NULL OR user_id IS NULL OR rating IS NULL
                   THEN 'invalid_field' END AS reject_reason
    FROM typed
)
SELECT seq, ingest_ts, vote_date, movie_id, user_id, rating FROM classified WHERE reject_reason IS NULL
