"""Jobs over landed responses, key lists and task logs."""
