-- Runs of consecutive popular 30-day windows (at least 100 votes, mean at least 4.0) per titled movie.
WITH counted AS (
    SELECT DISTINCT * FROM movie_votes WHERE rating IS NOT NULL
), titles AS (
    SELECT DISTINCT movie_id FROM title_changes
), win AS (
    SELECT movie_id, vote_date - back::INT AS s, rating FROM counted, range(30) AS r(back)
), popular AS (
    SELECT movie_id, s, count(*) AS n FROM win JOIN titles USING (movie_id)
    GROUP BY movie_id, s HAVING count(*) >= 100 AND sum(rating)::DOUBLE / count(*) >= 4.0
), islands AS (
    SELECT *, s - (row_number() OVER (PARTITION BY movie_id ORDER BY s))::INT AS grp FROM popular
)
SELECT movie_id::BIGINT AS movie_id, strftime(min(s), '%Y-%m-%d') AS first_window_start,
       strftime(max(s), '%Y-%m-%d') AS last_window_start, count(*)::BIGINT AS window_count,
       max(n)::BIGINT AS peak_vote_count
FROM islands GROUP BY movie_id, grp
