"""stockroom: manufacturing-inventory analytics on Apache Spark.

The library reads four inventory tables (materials, suppliers, purchase orders
and the daily consumption log) plus a feed of purchase-order status changes,
and computes availability, reorder lists, valuations, procurement tracking,
supplier scorecards, consumption analytics and rule-based alert reports.

Layout:

* ``stockroom.sources``   - table schemas, reading, loading, JSON export, ingest.
* ``stockroom.functions`` - shared column rules (openness, outstanding quantity,
  exact money rounding, rupee display, date arithmetic).
* ``stockroom.operators`` - DataFrame-in / DataFrame-out operators.
* ``stockroom.plans``     - jobs that bind tables at a location to operators.
* ``stockroom.streaming`` - streaming jobs over the status feed and the log.

Every operator builds a lazy Spark plan; no operator collects data rows to the
Spark driver.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
