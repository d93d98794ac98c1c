-- Per voter and month: votes, distinct movies and rating sum.
WITH counted AS (SELECT DISTINCT * FROM movie_votes WHERE rating IS NOT NULL)
SELECT user_id::BIGINT AS user_id, strftime(vote_date, '%Y-%m') AS year_month,
       count(*)::BIGINT AS vote_count, count(DISTINCT movie_id)::BIGINT AS movie_count,
       sum(rating)::BIGINT AS rating_sum
FROM counted GROUP BY ALL
