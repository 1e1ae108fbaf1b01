-- The user list without phone numbers.
SELECT user_id, full_name, email, role, created_at FROM users
