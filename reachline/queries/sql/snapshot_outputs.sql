-- uses: rank_contacts_scorecard, discard_list, ivr_campaign_scorecard
SELECT 'history' AS output_name, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers FROM clean_attempts
UNION ALL SELECT 'dialer_list', count(*), count(DISTINCT dni) FROM rank_contacts_scorecard
UNION ALL SELECT 'score_audit', count(*), count(DISTINCT customer_id) FROM rank_phones_scorecard
UNION ALL SELECT 'discards', count(*), count(DISTINCT dni) FROM discard_list
UNION ALL SELECT 'ivr_load', count(*), count(DISTINCT dni) FROM ivr_campaign_scorecard
