"""daybook: Spark jobs over personal records for many owners at once.

Plain-text ledgers, dated daily notes, workout logs, topic lists and YAML
config files become typed tables; composable DataFrame operators then
compute spending breakdowns, burn rate and runway, monthly cash flow,
time-use classification, goal pacing, rolling spike and drop callouts,
exercise-name matching and training progression.

Every operator is a function from DataFrames to DataFrames; nothing is
collected to the driver, the clock is an argument (``as_of``) and rule
tables are data.
"""

__all__ = ["tables", "sources", "operators", "functions", "plans", "streaming"]
