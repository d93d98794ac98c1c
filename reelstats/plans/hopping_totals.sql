-- Count, rating sum and mean per movie and 30-day window hopping daily, all movies.
WITH counted AS (
    SELECT DISTINCT * FROM movie_votes WHERE rating IS NOT NULL
), win AS (
    SELECT movie_id, vote_date - back::INT AS s, rating FROM counted, range(30) AS r(back)
)
SELECT movie_id::BIGINT AS movie_id, strftime(s, '%Y-%m-%d') AS window_start,
       strftime(s + 30, '%Y-%m-%d') AS window_end,
       count(*)::BIGINT AS vote_count, sum(rating)::BIGINT AS rating_sum,
       sum(rating)::DOUBLE / count(*) AS rating_average
FROM win GROUP BY movie_id, s
