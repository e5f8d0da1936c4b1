-- Per vote type: distinct votes, repeated rows, votes on no post, votes dated before their post's UTC day.
WITH d AS (SELECT id, any_value(post_id) AS post_id, any_value(vote_type_id) AS vote_type_id,
                  any_value(creation_date) AS creation_date, count(*) AS copies FROM votes GROUP BY id),
p AS (SELECT id, creation_date FROM posts_questions UNION ALL SELECT id, creation_date FROM posts_answers)
SELECT d.vote_type_id, count(*) AS votes, CAST(sum(d.copies - 1) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE p.id IS NULL) AS dangling,
       count(*) FILTER (WHERE epoch_us(d.creation_date) < floor(epoch_us(p.creation_date) / 86400000000.0) * 86400000000) AS before_post
FROM d LEFT JOIN p ON p.id = d.post_id
GROUP BY d.vote_type_id
