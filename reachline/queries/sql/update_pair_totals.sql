SELECT * FROM @pair_totals[corrected_history]
