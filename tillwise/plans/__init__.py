"""Jobs and queries: each module builds lazy DataFrames from the stored and
landed tables, and offers ``<query>_job(spark, folder)`` entry points."""
