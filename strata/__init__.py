"""strata: a Spark-native sales warehouse.

Raw CRM and ERP extracts are loaded into a typed *bronze* layer, cleaned into
*silver* tables, and published as a *gold* star schema (customer and product
dimensions plus a sales fact).  Every cleansing rule is a Column expression,
every table build is a DataFrame -> DataFrame function, and the jobs that write
tables stage each write so that a failure never leaves a half-written table.

Subpackages:

* ``strata.functions`` - Column-level rules (trimming, code decoding, key repair).
* ``strata.operators`` - reusable DataFrame operators (latest-per-key, validity
  intervals, dense surrogate keys, skew-safe lookups, as-of lookups, profiling).
* ``strata.sources``   - table schemas, the typed extract reader and table store.
* ``strata.plans``     - the sales model: silver and gold builds, reports, jobs.
* ``strata.streaming`` - the daily sales feed as a Structured Streaming job.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
