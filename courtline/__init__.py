"""courtline: fantasy-basketball analytics as Spark DataFrame jobs.

Box scores, the player dimension, schedules and injury reports become fantasy
scores, player profiles, opponent-strength tables, leaderboards, trade
candidates, lagged model features and next-game predictions.  Every job is a
lazy DataFrame plan; only writers, streaming sinks and model fits run actions.

Layout:
  sources/    table readers with declared schemas, keyed JSON, versioned tables
  functions/  Column expressions (scoring, names, positions, messages)
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs that read a data folder and compose operators
  streaming/  Structured Streaming jobs with idempotent upserting sinks
"""

__version__ = "0.1.0"
