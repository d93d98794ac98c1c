-- Monthly ratings keyed by the legacy label: 'YYYY-0' followed by the month number.
WITH counted AS (
    SELECT DISTINCT * FROM movie_votes WHERE rating IS NOT NULL
), titles AS (
    SELECT movie_id, title FROM (
        SELECT movie_id, title,
               row_number() OVER (PARTITION BY movie_id ORDER BY ingest_ts DESC, seq DESC) AS rn
        FROM title_changes) WHERE rn = 1
)
SELECT movie_id::BIGINT AS movie_id,
       strftime(vote_date, '%Y') || '-0' || CAST(month(vote_date) AS VARCHAR) AS year_month, title,
       count(*)::BIGINT AS vote_count, sum(rating)::BIGINT AS rating_sum,
       count(DISTINCT user_id)::BIGINT AS unique_voter_count
FROM counted JOIN titles USING (movie_id)
GROUP BY ALL
