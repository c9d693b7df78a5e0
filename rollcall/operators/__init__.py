"""DataFrame-to-DataFrame operators of the membership jobs."""
