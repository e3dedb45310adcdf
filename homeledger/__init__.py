"""homeledger: Spark jobs for homes-for-sale listing data.

Stored search-result pages become clean, typed listings; listings are kept as
dated snapshots and as an append-only history of each listing's asking prices;
serving tables are loaded from the history; market statistics are computed
over all of it.  Every job is a plain ``DataFrame -> DataFrame`` function (or a
small writer around one) so that jobs compose with ``DataFrame.transform`` and
leave planning to Catalyst.
"""

from pyspark import cloudpickle as _cloudpickle

import homeledger as _self

# The HTML pass runs Python code from this package inside Spark's Python
# workers.  Shipping the package's functions by value means executors do not
# need the package installed or on their path.
_cloudpickle.register_pickle_by_value(_self)

__version__ = "0.1.0"
