"""voxelframe: light-sheet microscopy volumes as Spark DataFrames.

Slice stacks and 3-D files are listed, ordered, decoded and cut into chunks;
chunks are regridded, pooled into multi-resolution pyramids, meshed per label
and published as chunked layers with JSON metadata, for many layers in one job.
"""

import sys

# Arrow and pandas functions of this package are shipped to Python workers by value,
# so executors run them without the package being installed or on their path.
try:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
