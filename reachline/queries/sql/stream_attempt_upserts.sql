-- uses: latest_changes
SELECT c.*, change_id, changed_at FROM @clean_attempts[latest_changes] c JOIN latest_changes USING (attempt_id)
