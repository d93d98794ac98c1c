-- Titled movies and 1-day windows hopping daily with at least 3 votes and mean at least 4.0.
WITH counted AS (
    SELECT DISTINCT * FROM movie_votes WHERE rating IS NOT NULL
), titles AS (
    SELECT movie_id, title FROM (
        SELECT movie_id, title,
               row_number() OVER (PARTITION BY movie_id ORDER BY ingest_ts DESC, seq DESC) AS rn
        FROM title_changes) WHERE rn = 1
), win AS (
    SELECT movie_id, vote_date - back::INT AS s, rating FROM counted, range(1) AS r(back)
)
SELECT movie_id::BIGINT AS movie_id, strftime(s, '%Y-%m-%d') AS window_start,
       strftime(s + 1, '%Y-%m-%d') AS window_end, title,
       count(*)::BIGINT AS vote_count, sum(rating)::DOUBLE / count(*) AS rating_average
FROM win JOIN titles USING (movie_id)
GROUP BY movie_id, s, title
HAVING count(*) >= 3 AND sum(rating)::DOUBLE / count(*) >= 4.0
