"""DataFrame-in, DataFrame-out operators.

* ``stock``        - open PO quantity, availability, low stock, valuations, flags.
* ``procurement``  - open orders, delays, receipts, reference checks, exposure.
* ``reports``      - critical alerts, reorder and expedite actions, the report.
* ``consumption``  - top consumers, daily/monthly/rolling totals, cube, anomalies.
* ``planning``     - cover, stock-out projection, reorder points, ABC, forecasts.
* ``suppliers``    - directory by city, punctuality, lead times, scorecard.
* ``estimates``    - distinct counts, quantiles and heavy hitters for large logs.
* ``status_feed``  - PO status history, current state and merge.
* ``risk``         - late-delivery probability with MLlib.

Each query with an exact answer has a ``<query>.sql`` statement beside this
code, used by the tests (see ``stockroom.oracle``).
"""
