-- Movies with counted votes and no title change at all.
WITH counted AS (SELECT DISTINCT * FROM movie_votes WHERE rating IS NOT NULL)
SELECT movie_id::BIGINT AS movie_id, count(*)::BIGINT AS vote_count,
       min(vote_date) AS first_vote_date, max(vote_date) AS last_vote_date
FROM counted WHERE movie_id NOT IN (SELECT movie_id FROM title_changes)
GROUP BY ALL
