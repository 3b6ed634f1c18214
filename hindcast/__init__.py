"""hindcast: forecast-history analytics on Spark.

A public forecast service only ever exposes the next seven days.  Saving every
pull with its instant turns that into a history in which each (location, day)
is forecast again and again.  This package turns that history into the
relations a forecast user needs -- the latest forecast, one forecast per issue
day, accuracy of advance forecasts against the same-day forecast, location
statistics and data-quality reports -- as plain DataFrame transformations
that Catalyst plans and Spark executes at cluster scale.

Layout:

* ``functions``  -- Column -> Column expressions (categories, issue day, errors).
* ``operators``  -- reusable DataFrame -> DataFrame building blocks.
* ``sources``    -- table readers, payload parsing and table sinks.
* ``plans``      -- the end-to-end relations and reports.
* ``streaming``  -- Structured Streaming versions of ingest and maintenance.
* ``jobs``       -- one entry point per relation, taking (spark, tables_dir).
"""

__version__ = "0.1.0"
