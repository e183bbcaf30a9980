-- uses: merged_history
SELECT c.*, change_id FROM @clean_attempts[merged_history] c JOIN merged_history USING (attempt_id)
