"""Word statistics and nutrition clustering as PySpark DataFrame jobs."""

import sys

from pyspark import cloudpickle

from larder.features import NUTRIENTS, Feature, FeatureSpec
from larder.model import ClusterModel, Scaling

__all__ = ["NUTRIENTS", "ClusterModel", "Feature", "FeatureSpec", "Scaling"]

# Pickle the few NumPy kernels by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
