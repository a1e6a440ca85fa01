"""Column expressions shared by the jobs: text parsing and aggregate measures."""
