"""I/O for input tables, CSV files, job outputs and the cluster's shared scratch directory."""
