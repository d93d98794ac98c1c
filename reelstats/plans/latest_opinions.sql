-- Per titled movie: voters, sum and mean of ratings when only the newest vote of each voter counts.
WITH standing AS (
    SELECT movie_id, rating FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id, user_id ORDER BY vote_date DESC, ingest_ts DESC, seq DESC) AS rn
        FROM movie_votes WHERE rating IS NOT NULL) WHERE rn = 1
), titles AS (
    SELECT movie_id, title FROM (
        SELECT movie_id, title,
               row_number() OVER (PARTITION BY movie_id ORDER BY ingest_ts DESC, seq DESC) AS rn
        FROM title_changes) WHERE rn = 1
)
SELECT movie_id::BIGINT AS movie_id, title, count(*)::BIGINT AS voter_count, sum(rating)::BIGINT AS rating_sum,
       sum(rating)::DOUBLE / count(*) AS rating_average
FROM standing JOIN titles USING (movie_id)
GROUP BY ALL
