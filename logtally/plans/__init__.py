"""Named queries over a folder of tables, each with the SQL that states its result, and write jobs."""
