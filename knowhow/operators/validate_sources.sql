-- Rows breaking referential or time rules per table and rule (distinct records; repeats as extra copies).
WITH q AS (SELECT id FROM posts_questions), a AS (SELECT id FROM posts_answers),
p AS (SELECT id FROM posts_questions UNION SELECT id FROM posts_answers),
v AS (SELECT DISTINCT * FROM votes), c AS (SELECT DISTINCT * FROM comments)
SELECT 'votes' AS table_name, 'repeated_row' AS rule, CAST((SELECT count(*) FROM votes) - (SELECT count(DISTINCT id) FROM votes) AS BIGINT) AS violations
UNION ALL SELECT 'comments', 'repeated_row', CAST((SELECT count(*) FROM comments) - (SELECT count(DISTINCT id) FROM comments) AS BIGINT)
UNION ALL SELECT 'posts_answers', 'dangling_parent', (SELECT count(*) FROM posts_answers x WHERE x.parent_id NOT IN (SELECT id FROM q))
UNION ALL SELECT 'posts_questions', 'dangling_owner', (SELECT count(*) FROM posts_questions x WHERE x.owner_user_id IS NOT NULL AND x.owner_user_id NOT IN (SELECT id FROM users))
UNION ALL SELECT 'posts_answers', 'dangling_owner', (SELECT count(*) FROM posts_answers x WHERE x.owner_user_id IS NOT NULL AND x.owner_user_id NOT IN (SELECT id FROM users))
UNION ALL SELECT 'votes', 'dangling_post', (SELECT count(*) FROM v WHERE v.post_id NOT IN (SELECT id FROM p))
UNION ALL SELECT 'comments', 'dangling_post', (SELECT count(*) FROM c WHERE c.post_id NOT IN (SELECT id FROM p))
UNION ALL SELECT 'posts_questions', 'dangling_accept', (SELECT count(*) FROM posts_questions x WHERE x.accepted_answer_id IS NOT NULL AND x.accepted_answer_id NOT IN (SELECT id FROM a))
UNION ALL SELECT 'posts_questions', 'unknown_tag', (SELECT count(*) FROM posts_questions x WHERE EXISTS (
    SELECT 1 FROM unnest(string_split(x.tags, '|')) AS t(tag) WHERE t.tag NOT IN (SELECT tag_name FROM tags)))
UNION ALL SELECT 'posts_questions', 'before_signup', (SELECT count(*) FROM posts_questions x JOIN users u ON u.id = x.owner_user_id WHERE x.creation_date < u.creation_date)
UNION ALL SELECT 'posts_answers', 'before_signup', (SELECT count(*) FROM posts_answers x JOIN users u ON u.id = x.owner_user_id WHERE x.creation_date < u.creation_date)
