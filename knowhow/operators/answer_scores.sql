-- Early answers made within 120 days: 120-day net votes from sign-up and accept votes, 0 when unvoted.
WITH ea AS (
  SELECT id, span, creation_date FROM (
    SELECT a.id,
           CAST(trunc((epoch_us(a.creation_date) - epoch_us(u.creation_date)) / 86400000000.0) AS BIGINT) AS span,
           u.creation_date
    FROM posts_answers a JOIN users u ON u.id = a.owner_user_id
    WHERE a.community_owned_date IS NULL AND u.creation_date <= TIMESTAMPTZ '2010-04-10 00:00:00+00'
  ) WHERE span BETWEEN 0 AND 600
), v AS (
  SELECT DISTINCT id, post_id, vote_type_id, creation_date FROM votes WHERE vote_type_id IN (1, 2, 3)
), j AS (
  SELECT ea.id, v.vote_type_id,
         CAST(trunc((epoch_us(v.creation_date) - epoch_us(ea.creation_date)) / 86400000000.0) AS BIGINT) AS vspan
  FROM ea JOIN v ON v.post_id = ea.id
), s AS (
  SELECT id,
         count(*) FILTER (WHERE vote_type_id = 2 AND vspan <= 120)
           - count(*) FILTER (WHERE vote_type_id = 3 AND vspan <= 120) AS score120,
         count(*) FILTER (WHERE vote_type_id = 1) AS acception
  FROM j WHERE vspan BETWEEN 0 AND 600 GROUP BY id
)
SELECT ea.id, ea.span, CAST(coalesce(s.score120, 0) AS BIGINT) AS score, CAST(coalesce(s.acception, 0) AS BIGINT) AS acception
FROM ea LEFT JOIN s ON s.id = ea.id
WHERE ea.span BETWEEN 0 AND 120
