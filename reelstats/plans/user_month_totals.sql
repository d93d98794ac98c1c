-- Vote count and rating sum per movie, month and user.
WITH counted AS (SELECT DISTINCT * FROM movie_votes WHERE rating IS NOT NULL)
SELECT movie_id::BIGINT AS movie_id, strftime(vote_date, '%Y-%m') AS year_month, user_id::BIGINT AS user_id,
       count(*)::BIGINT AS vote_count, sum(rating)::BIGINT AS rating_sum
FROM counted GROUP BY ALL
