SELECT * FROM @rank_contacts_scorecard[no_history]
