"""DataFrame-to-DataFrame operators of the end-of-day build."""
