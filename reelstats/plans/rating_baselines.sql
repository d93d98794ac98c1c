-- Regularized movie and user offsets around the global mean, three alternating rounds.
WITH counted AS (SELECT DISTINCT * FROM movie_votes WHERE rating IS NOT NULL),
g AS (SELECT avg(rating::DOUBLE) AS mu, count(*) AS n FROM counted),
m1 AS (SELECT movie_id, sum(rating - mu) / (25 + count(*)) AS b FROM counted, g GROUP BY movie_id),
u1 AS (SELECT user_id, sum(rating - mu - m1.b) / (10 + count(*)) AS b FROM counted JOIN m1 USING (movie_id), g GROUP BY user_id),
m2 AS (SELECT movie_id, sum(rating - mu - u1.b) / (25 + count(*)) AS b FROM counted JOIN u1 USING (user_id), g GROUP BY movie_id),
u2 AS (SELECT user_id, sum(rating - mu - m2.b) / (10 + count(*)) AS b FROM counted JOIN m2 USING (movie_id), g GROUP BY user_id),
m3 AS (SELECT movie_id, sum(rating - mu - u2.b) / (25 + count(*)) AS b, count(*) AS n FROM counted JOIN u2 USING (user_id), g GROUP BY movie_id),
u3 AS (SELECT user_id, sum(rating - mu - m3.b) / (10 + count(*)) AS b, count(*) AS n FROM counted JOIN m3 USING (movie_id), g GROUP BY user_id)
SELECT 'movie' AS kind, movie_id::BIGINT AS id, b AS bias, n::BIGINT AS vote_count FROM m3
UNION ALL
SELECT 'user', user_id::BIGINT, b, n::BIGINT FROM u3
UNION ALL
SELECT 'global', 0::BIGINT, mu, n::BIGINT FROM g
