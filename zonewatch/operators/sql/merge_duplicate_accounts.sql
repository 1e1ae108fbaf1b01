-- Accounts that give way to the lowest user_id with their e-mail, and what moves there.
WITH k AS (SELECT user_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e FROM users),
g AS (SELECT e, min(user_id) AS kept FROM k WHERE e <> '' GROUP BY e HAVING count(*) > 1),
r AS (SELECT user_id, count(DISTINCT report_id) AS n FROM incidents GROUP BY user_id),
c AS (SELECT user_id, count(DISTINCT contact_id) AS n FROM contacts GROUP BY user_id)
SELECT k.user_id, g.kept AS kept_user_id, k.e AS email, coalesce(r.n, 0)::BIGINT AS reports_moved, coalesce(c.n, 0)::BIGINT AS contacts_moved
FROM k JOIN g ON g.e = k.e LEFT JOIN r ON r.user_id = k.user_id LEFT JOIN c ON c.user_id = k.user_id WHERE k.user_id <> g.kept
