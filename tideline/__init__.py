"""tideline: keyed, time-ordered analytics on sensor event streams, built on Spark.

The library is a set of plain ``DataFrame -> DataFrame`` operators (running
aggregates, windows, watermarks and late data, alerts, sequence patterns,
stream joins, changelogs) plus readers and writers for the formats the
readings arrive in. Every operator is a Catalyst plan; the few that need
ordered state per key fall back to Arrow-batched pandas code inside tasks.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks (pandas scans, user functions) are shipped
# by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
