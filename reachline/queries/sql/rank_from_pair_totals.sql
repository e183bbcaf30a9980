SELECT * FROM @rank_contacts_scorecard[corrected_history]
