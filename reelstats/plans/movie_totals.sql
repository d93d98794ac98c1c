-- All-time totals, exact distinct voters and unrounded mean per titled movie.
WITH counted AS (
    SELECT DISTINCT * FROM movie_votes WHERE rating IS NOT NULL
), titles AS (
    SELECT movie_id, title FROM (
        SELECT movie_id, title,
               row_number() OVER (PARTITION BY movie_id ORDER BY ingest_ts DESC, seq DESC) AS rn
        FROM title_changes) WHERE rn = 1
)
SELECT movie_id::BIGINT AS movie_id, title,
       count(*)::BIGINT AS vote_count, sum(rating)::BIGINT AS rating_sum,
       count(DISTINCT user_id)::BIGINT AS unique_voter_count,
       sum(rating)::DOUBLE / count(*) AS rating_average
FROM counted JOIN titles USING (movie_id)
GROUP BY ALL
