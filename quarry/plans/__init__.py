"""Named queries: each takes (spark, folder) and returns a DataFrame over the tables in folder."""
