"""Spark jobs that keep deployed workspaces in sync with their repositories."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
