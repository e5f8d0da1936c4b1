-- Answers within 600 days of the author's sign-up (as_of 2011-12-31, user cutoff 2010-04-10).
SELECT id, span, creation_date FROM (
  SELECT a.id,
         CAST(trunc((epoch_us(a.creation_date) - epoch_us(u.creation_date)) / 86400000000.0) AS BIGINT) AS span,
         u.creation_date
  FROM posts_answers a JOIN users u ON u.id = a.owner_user_id
  WHERE a.community_owned_date IS NULL
    AND u.creation_date <= TIMESTAMPTZ '2010-04-10 00:00:00+00'
) WHERE span BETWEEN 0 AND 600
