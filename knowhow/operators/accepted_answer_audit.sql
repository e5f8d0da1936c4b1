-- Status of each question's accepted answer and whether an accept vote backs it.
SELECT q.id, q.accepted_answer_id,
       CASE WHEN a.id IS NULL THEN 'missing'
            WHEN a.parent_id <> q.id THEN 'wrong_parent'
            WHEN a.owner_user_id IS NULL THEN 'no_owner'
            WHEN a.owner_user_id = q.owner_user_id THEN 'self'
            ELSE 'ok' END AS status,
       EXISTS (SELECT 1 FROM votes v WHERE v.vote_type_id = 1 AND v.post_id = q.accepted_answer_id) AS has_accept_vote
FROM posts_questions q LEFT JOIN posts_answers a ON a.id = q.accepted_answer_id
WHERE q.accepted_answer_id IS NOT NULL
