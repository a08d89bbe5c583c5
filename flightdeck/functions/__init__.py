"""Column expressions shared by the jobs: time parsing, fills and codes."""
