-- Full monthly rows of the movie-months that got a counted vote on the latest UTC arrival day.
WITH counted AS (
    SELECT DISTINCT * FROM movie_votes WHERE rating IS NOT NULL
), titles AS (
    SELECT movie_id, title FROM (
        SELECT movie_id, title,
               row_number() OVER (PARTITION BY movie_id ORDER BY ingest_ts DESC, seq DESC) AS rn
        FROM title_changes) WHERE rn = 1
), last_day AS (
    SELECT max(ingest_ts AT TIME ZONE 'UTC')::DATE AS d FROM movie_votes
), touched AS (
    SELECT DISTINCT movie_id, strftime(vote_date, '%Y-%m') AS year_month
    FROM counted, last_day WHERE (ingest_ts AT TIME ZONE 'UTC')::DATE = last_day.d
)
SELECT movie_id::BIGINT AS movie_id, strftime(vote_date, '%Y-%m') AS year_month, title,
       count(*)::BIGINT AS vote_count, sum(rating)::BIGINT AS rating_sum,
       count(DISTINCT user_id)::BIGINT AS unique_voter_count
FROM counted JOIN titles USING (movie_id)
WHERE (movie_id, strftime(vote_date, '%Y-%m')) IN (SELECT (movie_id, year_month) FROM touched)
GROUP BY ALL
