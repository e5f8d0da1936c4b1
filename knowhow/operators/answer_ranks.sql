-- Dense rank of each question's counted answers by windowed score, then answer UTC day.
WITH qws AS (
  SELECT a.id, count(*) FILTER (WHERE v.vote_type_id = 2) - count(*) FILTER (WHERE v.vote_type_id = 3) AS scores
  FROM (SELECT DISTINCT id, post_id, vote_type_id, creation_date FROM votes WHERE vote_type_id IN (2, 3)) v
  JOIN posts_answers a ON a.id = v.post_id JOIN posts_questions q ON q.id = a.parent_id
  WHERE CAST(trunc((epoch_us(v.creation_date) - epoch_us(q.creation_date)) / 86400000000.0) AS BIGINT) BETWEEN 0 AND 120
  GROUP BY a.id
),
ranks AS (
  SELECT parent_id, answer_id, owner_user_id,
         dense_rank() OVER (PARTITION BY parent_id ORDER BY score DESC, day) AS rank
  FROM (
    SELECT a.parent_id, a.id AS answer_id, a.owner_user_id, coalesce(qws.scores, 0) AS score,
           floor(epoch_us(a.creation_date) / 86400000000.0) AS day
    FROM posts_answers a JOIN users u ON u.id = a.owner_user_id
    LEFT JOIN qws ON qws.id = a.id
    WHERE a.creation_date >= u.creation_date AND a.creation_date <= TIMESTAMPTZ '2010-08-08 00:00:00+00'
  )
)
SELECT parent_id, answer_id, owner_user_id, CAST(rank AS BIGINT) AS rank FROM ranks
