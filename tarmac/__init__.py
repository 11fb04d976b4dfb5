"""tarmac: airline on-time analytics on Spark.

The package turns raw on-time flight files and a live flight-event topic into
typed tables, delay and cancellation marts, live dashboard metrics, a
high-delay alert and a delay outlook answered from scored flights.

Layout:

* ``tarmac.functions``  -- Column expressions (casts, dates, labels, exact rounding).
* ``tarmac.sources``    -- readers and writers: raw CSV, tables, topic, predictions.
* ``tarmac.operators``  -- DataFrame -> DataFrame operators (cleaning, marts,
  live metrics, alerting, outlook, delay model).
* ``tarmac.plans``      -- whole jobs that read, compute and publish tables.
* ``tarmac.streaming``  -- Structured Streaming queries over the event topic.
"""

__version__ = "0.1.0"
