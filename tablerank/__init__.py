"""Spark jobs that turn stored population-list pages into clean, ranked tables.

The library reads stored HTML snapshots, scraped table rows and landed export
files, cleans messy text into validated numbers, classifies and ranks rows per
page run, and returns every report and dashboard dataset as a DataFrame.

Layout:

* ``functions``  -- Column -> Column expressions (cleaning, parsing, URLs, text).
* ``operators``  -- DataFrame -> DataFrame steps (validation, metrics, views,
  aggregates, history).
* ``sources``    -- readers and writers: tables, HTML pages, export files, sinks.
* ``plans``      -- composite jobs built from the steps above.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
* ``jobs``       -- one ``(spark, data_dir)`` entry point per named query.

``python -m tablerank`` runs the whole scrape job over stored snapshots from
the command line.
"""

__version__ = "0.1.0"
