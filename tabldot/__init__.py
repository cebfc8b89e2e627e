"""tabldot: lunch-menu snapshots, calorie estimates and team meal polls as Spark jobs.

The package turns captured ordering-site pages into a daily menu snapshot, estimates
calories from dish names with ordered keyword rules, composes one random meal per menu
type into a poll, and tallies emoji reactions into a winner -- for every branch, day and
poll in one distributed job.

Layout:
  sources/    explicit schemas, table readers and partition-rewriting sinks
  functions/  column expressions (prices, calorie rules, labels, JSON shapes)
  operators/  building blocks that need more than one expression (HTML parsing,
              seeded picks, winner ordering)
  plans/      the jobs, DataFrame in, DataFrame out
  streaming/  Structured Streaming variants of the snapshot and the vote collector
  jobs        entry points taking (spark, root) that read the tables and run a plan
"""

__version__ = "0.1.0"
