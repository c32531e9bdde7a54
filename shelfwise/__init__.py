"""shelfwise: inventory replenishment and demand planning on Apache Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``shelfwise.sources``   - declared schemas, table loading, plan CSV export and re-import,
                            forecast worksheet intake.
* ``shelfwise.functions`` - exact integer arithmetic, date parsing and text helpers as Columns.
* ``shelfwise.operators`` - demand, stock, purchase, promotion, aging and profit signals, the
                            replenishment plan, report summaries, reviews, supply analytics and
                            the batch-versioned forecast store.
* ``shelfwise.plans``     - whole jobs that read a folder of source tables and return results.
* ``shelfwise.streaming`` - incremental daily demand and inbound arrival tracking.
"""

from shelfwise.params import PlanParams

__all__ = ["PlanParams"]
__version__ = "0.1.0"
