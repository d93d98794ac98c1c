-- Distinct vote messages per UTC arrival day and lag in days behind the vote date.
WITH msgs AS (SELECT DISTINCT * FROM movie_votes)
SELECT (ingest_ts AT TIME ZONE 'UTC')::DATE AS arrival_day,
       ((ingest_ts AT TIME ZONE 'UTC')::DATE - vote_date)::INT AS lag_days,
       count(*)::BIGINT AS vote_count
FROM msgs GROUP BY ALL
