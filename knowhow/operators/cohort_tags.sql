-- Tags with at least one cohort member.
WITH ea AS (
  SELECT * FROM (
    SELECT a.id, a.owner_user_id, a.parent_id, u.creation_date,
           CAST(trunc((epoch_us(a.creation_date) - epoch_us(u.creation_date)) / 86400000000.0) AS BIGINT) AS span
    FROM posts_answers a JOIN users u ON u.id = a.owner_user_id
    WHERE a.community_owned_date IS NULL AND u.creation_date <= TIMESTAMPTZ '2010-04-10 00:00:00+00'
  ) WHERE span BETWEEN 0 AND 600
),
avs AS (
  SELECT ea.id, any_value(ea.owner_user_id) AS owner_user_id, any_value(ea.parent_id) AS parent_id,
         any_value(ea.creation_date) AS creation_date,
         count(*) FILTER (WHERE v.vote_type_id = 2) - count(*) FILTER (WHERE v.vote_type_id = 3) AS score600
  FROM ea JOIN (SELECT DISTINCT id, post_id, vote_type_id, creation_date FROM votes WHERE vote_type_id IN (1, 2, 3)) v
    ON v.post_id = ea.id
  WHERE CAST(trunc((epoch_us(v.creation_date) - epoch_us(ea.creation_date)) / 86400000000.0) AS BIGINT) BETWEEN 0 AND 600
  GROUP BY ea.id
),
hot AS (SELECT tag_name FROM tags ORDER BY count DESC, tag_name LIMIT 10),
cohort AS (
  SELECT t.tag, avs.owner_user_id AS user_id, any_value(avs.creation_date) AS creation_date,
         CAST(sum(avs.score600) AS BIGINT) AS score600
  FROM avs JOIN posts_questions q ON q.id = avs.parent_id AND q.community_owned_date IS NULL,
       unnest(list_distinct(string_split(q.tags, '|'))) AS t(tag)
  WHERE t.tag IN (SELECT tag_name FROM hot)
  GROUP BY t.tag, avs.owner_user_id
)
SELECT DISTINCT tag FROM cohort
