"""parcelstar: a Spark-native dimensional warehouse and process analytics for courier operations.

The package turns the normalised operational tables of a courier business (companies, sites,
couriers, services, state events, incidents) into a star schema -- generated calendar and
time-of-day dimensions, surrogate-keyed dimensions and a transactional fact of state changes --
and answers questions about demand, client and site activity, courier workload, delivery times
per phase and incidents.

Layout:

* ``sources``   -- declared schemas, readers for the operational tables, the warehouse store.
* ``functions`` -- column expressions (calendar attributes, time parsing, keyword rules).
* ``operators`` -- domain-neutral DataFrame operators (surrogate keys, lookups, top-n, ordered
  sequences, dense grids, exact quantiles, data-quality rules, dimension history).
* ``plans``     -- the warehouse builders, the reports and the job functions.
* ``streaming`` -- Structured Streaming jobs over the state-event and incident feeds.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
