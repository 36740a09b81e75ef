"""Read tables and raw input files, and write results and intermediate tables."""
