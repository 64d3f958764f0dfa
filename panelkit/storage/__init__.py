"""Storage for job outputs and intermediate results."""
