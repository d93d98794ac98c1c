-- Monthly ratings straight from the valid raw vote and catalogue lines.
WITH vmsgs AS (SELECT DISTINCT seq, ingest_ts, line FROM vote_lines),
vf AS (SELECT *, string_split(line, ',') AS p FROM vmsgs),
votes AS (
    SELECT * FROM (
        SELECT seq,
               CASE WHEN regexp_full_match(p[1], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    THEN try(make_date(split_part(p[1], '-', 1)::BIGINT, split_part(p[1], '-', 2)::BIGINT,
                                       split_part(p[1], '-', 3)::BIGINT)) END AS vote_date,
               CASE WHEN regexp_full_match(p[2], '-?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END AS movie_id,
               CASE WHEN regexp_full_match(p[3], '-?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS user_id,
               CASE WHEN regexp_full_match(p[4], '-?[0-9]+') THEN TRY_CAST(p[4] AS INTEGER) END AS rating
        FROM vf WHERE len(p) >= 4)
    WHERE vote_date IS NOT NULL AND movie_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL
), tmsgs AS (SELECT DISTINCT seq, ingest_ts, line FROM title_lines),
tf AS (
    SELECT *, split_part(line, ',', 1) AS a, split_part(line, ',', 2) AS b,
           substr(line, length(split_part(line, ',', 1)) + length(split_part(line, ',', 2)) + 3) AS title
    FROM tmsgs WHERE len(string_split(line, ',')) >= 3
), tvalid AS (
    SELECT seq, ingest_ts, TRY_CAST(a AS INTEGER) AS movie_id, title FROM tf
    WHERE regexp_full_match(a, '-?[0-9]+') AND TRY_CAST(a AS INTEGER) IS NOT NULL
      AND regexp_full_match(b, '-?[0-9]+') AND TRY_CAST(b AS INTEGER) IS NOT NULL AND title <> ''
), titles AS (
    SELECT movie_id, title FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY ingest_ts DESC, seq DESC) AS rn FROM tvalid)
    WHERE rn = 1
)
SELECT movie_id::BIGINT AS movie_id, strftime(vote_date, '%Y-%m') AS year_month, title,
       count(*)::BIGINT AS vote_count, sum(rating)::BIGINT AS rating_sum,
       count(DISTINCT user_id)::BIGINT AS unique_voter_count
FROM votes JOIN titles USING (movie_id)
GROUP BY ALL
