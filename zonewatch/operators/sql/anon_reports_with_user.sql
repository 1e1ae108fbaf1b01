-- Anonymous reports that still store a user_id.
SELECT DISTINCT report_id, user_id FROM incidents WHERE is_anon = 1 AND user_id IS NOT NULL
