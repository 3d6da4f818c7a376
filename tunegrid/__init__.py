"""tunegrid: turn recorded playlist API pages and landed JSON documents into
deduplicated albums, artists and songs tables, and analyse them, on Spark.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python code that runs inside tasks (pandas UDFs, the page fetcher) is
# shipped with the job by value, so executors need not have the package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
