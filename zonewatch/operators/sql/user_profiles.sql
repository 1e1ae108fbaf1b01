-- Profile cards for all users.
SELECT user_id, full_name, email, CASE WHEN phone IS NULL OR phone = '' THEN 'N/A' ELSE phone END AS phone, role,
       regexp_replace(role, '_', ' ') AS role_label, upper(substr(full_name, 1, 1)) AS initial
FROM users
