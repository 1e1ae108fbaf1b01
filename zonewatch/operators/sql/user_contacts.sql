-- Contacts whose owner exists.
SELECT c.user_id, c.contact_id, c.name, c.phone, c.relation FROM contacts c WHERE c.user_id IN (SELECT user_id FROM users)
