"""brooklet: batch and streaming data jobs for a small online retailer, on Spark.

The package is a set of plain functions that take and return DataFrames:

* ``sources``    -- readers and writers: files, catalog tables, JDBC, message topics
* ``functions``  -- column-level helpers: parsing, text cleanup, exact money sums
* ``operators``  -- reusable DataFrame operators: cleaning, joins, windows, quality rules
* ``plans``      -- the retailer's batch jobs (orders, accounts, sales layers, events,
                    directory lookups, partner file ingestion)
* ``streaming``  -- Structured Streaming jobs over landed files and message topics

Every job is expressed with the DataFrame / SQL API so that Catalyst prunes columns,
pushes filters into the scans and picks join strategies; Python runs inside tasks only
where remote I/O or a per-row helper needs it.
"""

__version__ = "0.1.0"
