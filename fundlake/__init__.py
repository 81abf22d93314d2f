"""fundlake: Spark jobs that turn landed market pages and regulator filings into
clean fundamentals tables for listed securities.

Daily side: screener HTML pages and quote-name feeds become typed, filtered
stock and fund quote tables, gated and published as snapshots.
Annual side: listing, registry, income-statement and share-capital files
become a ticker-to-company map, five years of net income and share counts,
gated and published with a coverage report.
"""

import sys

from pyspark import cloudpickle

# Code that runs in Python workers travels inside the task closure, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
