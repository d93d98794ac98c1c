-- One row per vote message.
SELECT DISTINCT * FROM movie_votes
