-- Of the voters whose earliest counted vote falls in a month, how many vote in each month from then on.
WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', vote_date) AS month FROM movie_votes WHERE rating IS NOT NULL
), cohorts AS (
    SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month)::INTEGER AS months_since,
       cohort_size::BIGINT AS cohort_size, count(*)::BIGINT AS active_voters, count(*)::DOUBLE / cohort_size AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_size
