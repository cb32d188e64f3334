SELECT * FROM latest_library_snapshot
