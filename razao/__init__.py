"""razao: sales-ledger reports on Spark.

Ledger files mix seller (001), customer (002) and sale (003) lines whose fields
are split by a delimiter character.  The package reads such lines from tables,
text folders or binary listings, parses them into typed records, sets malformed
lines aside with a reason, and computes one report per file: distinct
customers, distinct sellers, the most expensive sale and the worst seller.
Every step is a DataFrame-to-DataFrame function, so it runs the same on a
laptop and on a cluster; streaming jobs reuse the batch operators.
"""

import sys

from pyspark import cloudpickle

from razao.session import build_session, checkpoint_dir

# Ship the package's functions (pandas UDFs, file writers) to Python workers by
# value, so executors need only PySpark, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "checkpoint_dir"]
