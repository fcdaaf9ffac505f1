"""Named jobs and reports: each reads the input tables from a folder and composes operators."""
