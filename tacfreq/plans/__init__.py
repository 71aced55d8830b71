"""Plans built from the operators: enrichment, reports, quality checks, approximate answers, the batch run, linkage and the m2m classifier."""
