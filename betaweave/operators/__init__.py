"""DataFrame-to-DataFrame operators of the study and sequence jobs."""
