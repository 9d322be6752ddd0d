"""clipstream: video-engagement and event-stream analytics on Spark.

The package turns statistics feeds, landing CSV files, category-list documents
and integer event streams into per-key aggregates, trailing event-time windows
and quality reports.  Every operator is a plain DataFrame function; the jobs in
``clipstream.plans`` compose them over Parquet tables, and the jobs in
``clipstream.streaming`` run the same operators under Structured Streaming.
"""

import sys

from pyspark import cloudpickle

# Python tasks run functions defined in this package (user-function demos, the
# streaming window state).  Pickling the package's functions by value lets any
# executor run them without the package being installed on its workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
