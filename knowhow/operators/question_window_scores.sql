-- Net votes per answer within 120 days of its question being asked.
WITH v AS (SELECT DISTINCT id, post_id, vote_type_id, creation_date FROM votes WHERE vote_type_id IN (2, 3))
SELECT a.id, CAST(count(*) FILTER (WHERE v.vote_type_id = 2) - count(*) FILTER (WHERE v.vote_type_id = 3) AS BIGINT) AS scores
FROM v JOIN posts_answers a ON a.id = v.post_id JOIN posts_questions q ON q.id = a.parent_id
WHERE CAST(trunc((epoch_us(v.creation_date) - epoch_us(q.creation_date)) / 86400000000.0) AS BIGINT) BETWEEN 0 AND 120
GROUP BY a.id
