"""linetally: batch and streaming jobs over raw text lines, built on Spark DataFrames.

The library turns landed text files into typed tables and runs counting and
extreme-value jobs over them: word counts, daily login counts, sorts of stored
count tables, yearly temperature extremes and sorts of stored yearly records.
Every job is a DataFrame-to-DataFrame function built from Spark's own
functions, so Catalyst plans it and whole-stage code generation runs it.

Subpackages:

* ``functions``: column expressions (trimming, tokenising, number checks).
* ``sources``: reading line tables and raw text files, writing text output.
* ``operators``: parsers, the malformed-line policy, aggregations and sorts.
* ``plans``: the end-to-end jobs and their reports over a folder of tables.
* ``streaming``: incremental and Structured Streaming forms of the jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
