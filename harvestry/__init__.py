"""harvestry: Spark jobs that turn captured web pages and security-advisory feeds
into clean, queryable tables.

The package is organised by role:

* ``sources``   - declared-schema readers for captures, feeds, logs, exports.
* ``functions`` - column expressions shared by the jobs (text, dates, URLs, HTML).
* ``operators`` - DataFrame-to-DataFrame jobs (dedupe, merge, repair, extract, report).
* ``plans``     - end-to-end jobs that chain operators and write tables.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
