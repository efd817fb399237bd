"""Foldline: Spark data pipelines for predictive modeling.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``models`` trainable
components, ``media`` audio and image preprocessing, ``sources`` readers and writers, ``plans`` prebuilt
queries and jobs, and ``streaming`` their streaming counterparts.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so that executors need only NumPy, pandas and Arrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
