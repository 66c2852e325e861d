"""DataFrame-in, DataFrame-out operators shared by batch and streaming jobs."""
