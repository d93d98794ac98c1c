-- Typed rows of the usable result messages of both topics.
WITH msgs AS (SELECT DISTINCT seq, ingest_ts, topic, msg_key, msg_value FROM result_changelog),
f AS (
    SELECT *,
           CASE WHEN json_valid(msg_key) THEN msg_key END AS jk,
           CASE WHEN json_valid(msg_value) THEN msg_value END AS jv
    FROM msgs
), g AS (
    SELECT *, coalesce(json_type(jk) = 'OBJECT', false) AS k_obj, coalesce(json_type(jv) = 'OBJECT', false) AS v_obj
    FROM f
), typed AS (
    SELECT *,
           CASE WHEN k_obj AND json_type(jk, '$.payload.movieId') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(jk ->> '$.payload.movieId' AS BIGINT) END AS movie_id,
           CASE WHEN k_obj THEN jk ->> '$.payload.yearMonth' END AS ym,
           CASE WHEN k_obj THEN jk ->> '$.payload.windowStart' END AS ws,
           CASE WHEN k_obj THEN jk ->> '$.payload.windowEnd' END AS we,
           CASE WHEN v_obj THEN jv ->> '$.payload.title' END AS title,
           CASE WHEN v_obj AND json_type(jv, '$.payload.voteCount') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(jv ->> '$.payload.voteCount' AS BIGINT) END AS vote_count,
           CASE WHEN v_obj AND json_type(jv, '$.payload.ratingSum') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(jv ->> '$.payload.ratingSum' AS BIGINT) END AS rating_sum,
           CASE WHEN v_obj AND json_type(jv, '$.payload.uniqueVoterCount') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(jv ->> '$.payload.uniqueVoterCount' AS BIGINT) END AS unique_voter_count,
           CASE WHEN v_obj AND json_type(jv, '$.payload.ratingAverage') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(jv ->> '$.payload.ratingAverage' AS DOUBLE) END AS rating_average
    FROM g
), classified AS (
    SELECT *,
           CASE WHEN topic = 'movie-ratings' AND movie_id IS NOT NULL AND ym IS NOT NULL THEN true
                WHEN topic = 'popular-movies' AND movie_id IS NOT NULL AND ws IS NOT NULL AND we IS NOT NULL THEN true
                ELSE false END AS key_ok,
           CASE WHEN topic = 'movie-ratings' AND title IS NOT NULL AND vote_count IS NOT NULL
                     AND rating_sum IS NOT NULL AND unique_voter_count IS NOT NULL THEN true
                WHEN topic = 'popular-movies' AND title IS NOT NULL AND vote_count IS NOT NULL
                     AND rating_average IS NOT NULL THEN true
                ELSE false END AS value_ok
    FROM typed
), accepted AS (
    SELECT seq, ingest_ts, topic, movie_id,
           CASE WHEN topic = 'movie-ratings' THEN ym END AS year_month,
           CASE WHEN topic = 'popular-movies' THEN ws END AS window_start,
           CASE WHEN topic = 'popular-movies' THEN we END AS window_end,
           title, vote_count,
           CASE WHEN topic = 'movie-ratings' THEN rating_sum END AS rating_sum,
           CASE WHEN topic = 'movie-ratings' THEN unique_voter_count END AS unique_voter_count,
           CASE WHEN topic = 'popular-movies' THEN rating_average END AS rating_average
    FROM classified WHERE key_ok AND value_ok
)
SELECT * FROM accepted
