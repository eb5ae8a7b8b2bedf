"""Ready-to-run jobs: each takes (spark, source folder) and returns a lazy
DataFrame over the tables in that folder."""
