"""farelake: flight-fare analytics on Spark.

Lands and cleans raw itinerary exports, builds route and airport fare reports, analyses the
route network, and runs Structured Streaming jobs over trip messages. Every job is a
DataFrame-to-DataFrame function built from Spark's own operators; I/O lives in
``farelake.sources`` and the runnable jobs in ``farelake.jobs``.
"""

__version__ = "0.1.0"
