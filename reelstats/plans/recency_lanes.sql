-- Lane of every vote message: current when the vote month is the UTC arrival month or later.
WITH msgs AS (SELECT DISTINCT seq, ingest_ts, vote_date FROM movie_votes)
SELECT seq, CASE WHEN date_trunc('month', vote_date) >= date_trunc('month', (ingest_ts AT TIME ZONE 'UTC')::DATE)
                 THEN 'current' ELSE 'backfill' END AS lane
FROM msgs
