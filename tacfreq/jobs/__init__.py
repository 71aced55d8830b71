"""Entry points taking (spark, folder) for every job, with the expected SQL that states their results."""
