"""Reports and monitoring jobs, each a lazy DataFrame over the stored tables."""
