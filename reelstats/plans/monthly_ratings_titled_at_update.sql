-- Monthly ratings titled by the latest title change that arrived no later than the key's last counted vote.
WITH counted AS (SELECT DISTINCT * FROM movie_votes WHERE rating IS NOT NULL),
totals AS (
    SELECT movie_id, strftime(vote_date, '%Y-%m') AS year_month,
           count(*)::BIGINT AS vote_count, sum(rating)::BIGINT AS rating_sum,
           count(DISTINCT user_id)::BIGINT AS unique_voter_count, max(ingest_ts) AS last_ts
    FROM counted GROUP BY ALL
), versions AS (SELECT DISTINCT movie_id, ingest_ts, seq, title FROM title_changes),
titled AS (
    SELECT t.movie_id, t.year_month, v.title,
           row_number() OVER (PARTITION BY t.movie_id, t.year_month ORDER BY v.ingest_ts DESC, v.seq DESC) AS rn
    FROM totals t JOIN versions v ON v.movie_id = t.movie_id AND v.ingest_ts <= t.last_ts
)
SELECT t.movie_id::BIGINT AS movie_id, t.year_month, x.title, t.vote_count, t.rating_sum, t.unique_voter_count
FROM totals t JOIN titled x ON x.movie_id = t.movie_id AND x.year_month = t.year_month AND x.rn = 1
