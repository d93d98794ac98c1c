-- Popular 30-day windows (at least 100 votes, mean at least 4.0) from votes and titles arrived before the newest UTC arrival day began, closed by then.
WITH cutoff AS (
    SELECT (max(ingest_ts AT TIME ZONE 'UTC')::DATE)::TIMESTAMP AS t FROM movie_votes
), arrived AS (
    SELECT DISTINCT v.* FROM movie_votes v, cutoff WHERE (v.ingest_ts AT TIME ZONE 'UTC') <= cutoff.t
), newest AS (
    SELECT max(vote_date) AS d FROM arrived
), counted AS (
    SELECT * FROM arrived WHERE rating IS NOT NULL
), titles AS (
    SELECT movie_id, title FROM (
        SELECT c.movie_id, c.title,
               row_number() OVER (PARTITION BY c.movie_id ORDER BY c.ingest_ts DESC, c.seq DESC) AS rn
        FROM title_changes c, cutoff WHERE (c.ingest_ts AT TIME ZONE 'UTC') <= cutoff.t) WHERE rn = 1
), win AS (
    SELECT movie_id, vote_date - back::INT AS s, rating FROM counted, range(30) AS r(back)
)
SELECT movie_id::BIGINT AS movie_id, strftime(s, '%Y-%m-%d') AS window_start,
       strftime(s + 30, '%Y-%m-%d') AS window_end, title,
       count(*)::BIGINT AS vote_count, sum(rating)::DOUBLE / count(*) AS rating_average
FROM win JOIN titles USING (movie_id), newest
WHERE s + 31 <= newest.d
GROUP BY movie_id, s, title
HAVING count(*) >= 100 AND sum(rating)::DOUBLE / count(*) >= 4.0
