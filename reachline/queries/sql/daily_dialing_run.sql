SELECT * FROM @snapshot_outputs[refresh_history]
