"""DataFrame-in, DataFrame-out building blocks of the early-warning jobs."""
