-- Popular 30-day windows (at least 100 votes, mean at least 4.0) among the windows that hold a counted vote arriving on the latest UTC arrival day.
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
    SELECT DISTINCT movie_id, vote_date - back::INT AS s
    FROM counted, last_day, range(30) AS r(back)
    WHERE (ingest_ts AT TIME ZONE 'UTC')::DATE = last_day.d
), win AS (
    SELECT movie_id, vote_date - back::INT AS s, rating FROM counted, range(30) AS r(back)
)
SELECT movie_id::BIGINT AS movie_id, strftime(s, '%Y-%m-%d') AS window_start,
       strftime(s + 30, '%Y-%m-%d') AS window_end, title,
       count(*)::BIGINT AS vote_count, sum(rating)::DOUBLE / count(*) AS rating_average
FROM win JOIN titles USING (movie_id)
WHERE (movie_id, s) IN (SELECT (movie_id, s) FROM touched)
GROUP BY movie_id, s, title
HAVING count(*) >= 100 AND sum(rating)::DOUBLE / count(*) >= 4.0
