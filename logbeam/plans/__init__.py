"""Jobs over the stored tables.  Each public job takes (spark, base, ...) where
`base` is the folder holding the tables as `<name>.parquet`, and returns a
DataFrame.  Jobs that persist results write below the session's work folder."""
