"""Sales-line analytics on Spark: load sales sheets into a star schema, validate the data and build reports."""
