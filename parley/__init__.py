"""parley: chat-message analytics on Apache Spark.

The package turns raw chat-message archives into message and user tables,
extracts keywords and key phrases, searches messages, scores toxicity,
maintains a labelled training set, trains and applies text classifiers,
produces phrase alerts and host-log digests, and prepares machine-learning
features. Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions and MLlib stages, so Catalyst plans and distributes
the work.

Layout:

* ``parley.sources``    readers and writers (JSON archives, JSON lines, CSV,
  Parquet, sharded exports)
* ``parley.functions``  column expressions shared by operators
* ``parley.operators``  the operators, grouped by domain
* ``parley.plans``      end-to-end jobs over a folder of input tables
* ``parley.streaming``  incremental versions of the jobs
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run inside tasks (pandas kernels, partition writers, state
# updates) are shipped by value, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
