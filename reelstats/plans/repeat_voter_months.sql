-- Movie-months with users who voted twice or more, and the votes beyond one per voter.
WITH counted AS (SELECT DISTINCT * FROM movie_votes WHERE rating IS NOT NULL),
per_user AS (
    SELECT movie_id, strftime(vote_date, '%Y-%m') AS year_month, user_id, count(*) AS n
    FROM counted GROUP BY ALL
)
SELECT movie_id::BIGINT AS movie_id, year_month,
       count(*) FILTER (WHERE n >= 2)::BIGINT AS repeat_voters,
       (sum(n) - count(*))::BIGINT AS extra_votes
FROM per_user GROUP BY ALL HAVING count(*) FILTER (WHERE n >= 2) > 0
