"""terrahex: environmental feeds to hexagon-hour feature tables on Spark.

Air quality, weather, boundary-layer, satellite fire, road traffic and elevation
feeds are cleaned, binned to H3 resolution-8 hexagons by UTC hour, and joined
into one gap-filled feature table.  Every job is a DataFrame function, so the
same code runs on a laptop and on a cluster.
"""

import sys

from pyspark import cloudpickle

# Ship the package's code inside UDFs and pandas functions, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "functions", "operators", "sources", "plans", "streaming"]
