"""Predefined queries over a landing folder. Each takes a SparkSession and the folder path.

Queries that run a job write its outputs to a scratch folder. To persist them, call the job in
`zonecast.jobs` or `zonecast.streaming` with your own output paths.
"""
