"""Course-activity analytics on Spark: pseudonymised LMS fact tables, summaries, chart data and findings."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few functions that run inside Python workers (CSV file writer, web-service
# fetch) are shipped with the task by value, so executors need no installed copy
# of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
