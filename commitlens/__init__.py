"""commitlens: mine software repository histories with Spark.

The library selects repositories from a listing or saved search pages, reads
scanned commit history and changed files, finds the commits whose messages match
sets of regular expressions, measures each change, and consolidates result
files. Every operator is a plain ``DataFrame -> DataFrame`` function, so jobs
compose with ``df.transform`` and Catalyst plans the whole chain at once.
"""

__version__ = "0.1.0"
