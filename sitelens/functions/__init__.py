"""Column expressions shared by the jobs: bag lookups, tolerant JSON, traffic rules, day arithmetic."""
