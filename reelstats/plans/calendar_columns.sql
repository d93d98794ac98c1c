-- Calendar fields of every vote message.
WITH msgs AS (SELECT DISTINCT seq, vote_date FROM movie_votes)
SELECT seq, year(vote_date)::INT AS year, month(vote_date)::INT AS month,
       strftime(vote_date, '%Y-%m') AS year_month,
       strftime(vote_date, '%Y') || '-0' || CAST(month(vote_date) AS VARCHAR) AS legacy_label,
       (date_diff('day', DATE '1970-01-01', date_trunc('month', vote_date)::DATE))::BIGINT * 86400000 AS month_start_ms,
       strftime(vote_date, '%Y-%m-%d') AS vote_day
FROM msgs
