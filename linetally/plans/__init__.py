"""End-to-end jobs: DataFrame-to-DataFrame transforms, reports and file runners.

Most jobs come in three forms:

* ``<job>(lines, ...)``: the transform over a DataFrame of lines, usable with
  ``DataFrame.transform``.
* ``<job>_report(spark, folder)``: the job over the named tables of a folder
  (``<folder>/<table>.parquet``). Reports skip malformed lines; the
  ``malformed_*`` reports list those lines for quarantine.
* ``run_<job>(spark, inputs, output)``: the file-to-file job: one or more
  inputs read as one bag, text output written to a folder that must not exist
  yet, and malformed lines failing the job unless ``on_malformed="drop"``.
"""
