"""Exchange rates and economic indicators on Spark: a yearly warehouse, its reports and models.

Rates are in local currency units per US dollar, so an increase is a depreciation. Percentages are
expressed in points (5.0 means 5%).
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
