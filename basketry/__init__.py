"""basketry: frequent-itemset and market-basket analytics on Spark DataFrames.

The package turns order rows, basket text files and collapsed (weighted)
baskets into itemsets, rules and reports.  Every operator is a plain function
from DataFrames to DataFrames, so plans compose with ``DataFrame.transform``
and Catalyst sees the whole query.

Layout:

* ``functions``  column expressions shared by the operators (tokenising,
  cleaning, UTC calendar arithmetic, text formats).
* ``sources``    readers and writers: the Parquet tables, basket text,
  item-count text, bracketed itemset text and the per-item index.
* ``operators``  basket building, item counting, the miners, itemset
  post-processing, rules, approximations and graph grouping.
* ``plans``      ready-made jobs, one function ``(spark, data_dir)`` per report.
* ``streaming``  Structured Streaming versions of the order-stream jobs.
"""

__version__ = "0.1.0"
