-- Keys where the stored monthly serving table and recomputed monthly totals disagree.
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
), serving AS (
    SELECT DISTINCT movie_id,
           CASE WHEN regexp_full_match(year_month, '[0-9]{4}-01[012]')
                THEN substr(year_month, 1, 5) || substr(year_month, 7, 2) ELSE year_month END AS year_month,
           title, vote_count, rating_sum, unique_voter_count
    FROM ratings_snapshot
)
SELECT coalesce(s.movie_id, c.movie_id) AS movie_id, coalesce(s.year_month, c.year_month) AS year_month,
       CASE WHEN c.movie_id IS NULL THEN 'only_serving' WHEN s.movie_id IS NULL THEN 'only_computed'
            ELSE 'different' END AS status
FROM serving s FULL OUTER JOIN monthly c ON s.movie_id = c.movie_id AND s.year_month = c.year_month
WHERE c.movie_id IS NULL OR s.movie_id IS NULL
   OR s.title IS DISTINCT FROM c.title OR s.vote_count IS DISTINCT FROM c.vote_count
   OR s.rating_sum IS DISTINCT FROM c.rating_sum OR s.unique_voter_count IS DISTINCT FROM c.unique_voter_count
