"""End-to-end jobs, from input files to written predictions."""
