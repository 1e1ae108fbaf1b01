-- Users whose trimmed, lower-cased e-mail is shared.
WITH k AS (SELECT user_id, email, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS ne FROM users),
g AS (SELECT ne, count(*) AS n FROM k WHERE ne IS NOT NULL GROUP BY ne HAVING count(*) > 1)
SELECT k.user_id, k.email, k.ne AS normalized_email, g.n::BIGINT AS group_size FROM k JOIN g ON g.ne = k.ne
