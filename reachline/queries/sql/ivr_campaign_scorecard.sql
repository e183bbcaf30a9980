-- uses: ivr_candidates
SELECT * FROM @ivr_load(ivr_candidates)
