"""Named jobs over a folder of tables: each reads what it needs and returns a DataFrame."""
