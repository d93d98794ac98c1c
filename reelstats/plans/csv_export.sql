-- Monthly ratings as unquoted CSV lines: year, month, title, votes, rating sum, voters.
WITH counted AS (
    SELECT DISTINCT * FROM movie_votes WHERE rating IS NOT NULL
), titles AS (
    SELECT movie_id, title FROM (
        SELECT movie_id, title,
               row_number() OVER (PARTITION BY movie_id ORDER BY ingest_ts DESC, seq DESC) AS rn
        FROM title_changes) WHERE rn = 1
), monthly AS (
    SELECT movie_id::BIGINT AS movie_id, strftime(vote_date, '%Y-%m') AS year_month, title,
           count(*)::BIGINT AS vote_count, sum(rating)::BIGINT AS rating_sum,
           count(DISTINCT user_id)::BIGINT AS unique_voter_count
    FROM counted JOIN titles USING (movie_id)
    GROUP BY ALL
)
SELECT movie_id, year_month,
       CAST(CAST(substr(year_month, 1, 4) AS INTEGER) AS VARCHAR) || ',' || CAST(CAST(substr(year_month, 6, 2) AS INTEGER) AS VARCHAR)
       || ',' || title || ',' || vote_count || ',' || rating_sum || ',' || unique_voter_count AS line
FROM monthly
