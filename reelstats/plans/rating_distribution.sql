-- Counted votes per movie and rating value.
WITH counted AS (SELECT DISTINCT * FROM movie_votes WHERE rating IS NOT NULL)
SELECT movie_id::BIGINT AS movie_id, rating, count(*)::BIGINT AS vote_count FROM counted GROUP BY ALL
