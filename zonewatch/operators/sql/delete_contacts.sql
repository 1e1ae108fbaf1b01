-- Contacts left after logged deletions by their owners.
WITH d AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(split_part(path, '?', 1), '^/api/emergency/contacts/([0-9]+)$', 1) AS BIGINT) AS contact_id, user_id
  FROM api_requests
  WHERE method = 'DELETE' AND user_id IS NOT NULL AND regexp_matches(split_part(path, '?', 1), '^/api/emergency/contacts/[0-9]+$'))
SELECT c.* FROM contacts c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.contact_id = c.contact_id AND d.user_id = c.user_id)
