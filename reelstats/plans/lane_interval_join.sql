-- Full outer join of current and backfill arrival windows on user-month key within 10 s, adding measures.
WITH counted AS (SELECT DISTINCT * FROM movie_votes WHERE rating IS NOT NULL),
laned AS (
    SELECT *, CASE WHEN date_trunc('month', vote_date) >= date_trunc('month', (ingest_ts AT TIME ZONE 'UTC')::DATE)
                   THEN 'current' ELSE 'backfill' END AS lane
    FROM counted
), sized AS (
    SELECT *, CASE WHEN lane = 'current' THEN 86400000000 ELSE 10000000 END AS size_us FROM laned
), w AS (
    SELECT lane, epoch_us(ingest_ts) // size_us AS win, movie_id::BIGINT AS movie_id,
           strftime(vote_date, '%Y-%m') AS year_month, user_id::BIGINT AS user_id,
           count(*)::BIGINT AS n, sum(rating)::BIGINT AS s, max(ingest_ts) AS ts
    FROM sized GROUP BY ALL
), c AS (SELECT * FROM w WHERE lane = 'current'), b AS (SELECT * FROM w WHERE lane = 'backfill')
SELECT coalesce(c.movie_id, b.movie_id) AS movie_id, coalesce(c.year_month, b.year_month) AS year_month,
       coalesce(c.user_id, b.user_id) AS user_id, c.ts AS current_ts, b.ts AS backfill_ts,
       (coalesce(c.n, 0) + coalesce(b.n, 0))::BIGINT AS vote_count,
       (coalesce(c.s, 0) + coalesce(b.s, 0))::BIGINT AS rating_sum
FROM c FULL OUTER JOIN b
  ON c.movie_id = b.movie_id AND c.year_month = b.year_month AND c.user_id = b.user_id
 AND abs(epoch_us(c.ts) - epoch_us(b.ts)) <= 10000000
