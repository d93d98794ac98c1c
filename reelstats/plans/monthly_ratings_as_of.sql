-- Monthly ratings from the votes and title changes that arrived before the newest UTC arrival day began.
WITH cutoff AS (
    SELECT (max(ingest_ts AT TIME ZONE 'UTC')::DATE)::TIMESTAMP AS t FROM movie_votes
), counted AS (
    SELECT DISTINCT v.* FROM movie_votes v, cutoff
    WHERE v.rating IS NOT NULL AND (v.ingest_ts AT TIME ZONE 'UTC') <= cutoff.t
), titles AS (
    SELECT movie_id, title FROM (
        SELECT c.movie_id, c.title,
               row_number() OVER (PARTITION BY c.movie_id ORDER BY c.ingest_ts DESC, c.seq DESC) AS rn
        FROM title_changes c, cutoff WHERE (c.ingest_ts AT TIME ZONE 'UTC') <= cutoff.t) WHERE rn = 1
)
SELECT movie_id::BIGINT AS movie_id, strftime(vote_date, '%Y-%m') AS year_month, title,
       count(*)::BIGINT AS vote_count, sum(rating)::BIGINT AS rating_sum,
       count(DISTINCT user_id)::BIGINT AS unique_voter_count
FROM counted JOIN titles USING (movie_id)
GROUP BY ALL
