"""Column expressions shared by the jobs: text, calendar and number formats."""
