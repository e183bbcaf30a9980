-- uses: rank_contacts_scorecard
SELECT * FROM rank_contacts_scorecard
