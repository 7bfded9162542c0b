"""Sources: landed fetch tables, key lists, and the REST fetch layer."""
