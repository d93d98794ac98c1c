-- Partial totals per lane, tumbling arrival window (UTC day or 10 s) and user-month key.
WITH counted AS (SELECT DISTINCT * FROM movie_votes WHERE rating IS NOT NULL),
laned AS (
    SELECT *, CASE WHEN date_trunc('month', vote_date) >= date_trunc('month', (ingest_ts AT TIME ZONE 'UTC')::DATE)
                   THEN 'current' ELSE 'backfill' END AS lane
    FROM counted
), sized AS (
    SELECT *, CASE WHEN lane = 'current' THEN 86400000000 ELSE 10000000 END AS size_us FROM laned
)
SELECT lane, make_timestamp((epoch_us(ingest_ts) // size_us) * size_us) AS window_start,
       make_timestamp((epoch_us(ingest_ts) // size_us) * size_us + size_us) AS window_end,
       movie_id::BIGINT AS movie_id, strftime(vote_date, '%Y-%m') AS year_month, user_id::BIGINT AS user_id,
       count(*)::BIGINT AS vote_count, sum(rating)::BIGINT AS rating_sum, max(ingest_ts) AS last_ingest_ts
FROM sized GROUP BY ALL
