"""Training-data preparation: filters, counts, searches, packing, archives.

One module per operator.  Each operator takes a DataFrame and the names of
the columns it needs, ignores every other column, and returns a table with
fixed column names; ``queries`` applies them to a folder of tables.  Nothing
outside this subpackage imports it.
"""
