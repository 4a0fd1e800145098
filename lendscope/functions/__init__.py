"""Column expressions shared by the jobs: scores, bands, formats, state solutions."""
