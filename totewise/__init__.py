"""totewise: warehouse fulfilment analytics on Spark.

Cleans raw order-pick feeds, packs order lines into totes under weight and
volume caps, labels totes and builds pick lists, reconciles planned picks
against receipt snapshots, maintains a product catalog and reports on the
pick archive. Every operator is a function from DataFrames to DataFrames.

Layout:

- ``functions``: column expressions (lenient numbers, Buddhist-era dates, padding, formatting).
- ``sources``: declared-schema readers with per-file checks, writers, the JDBC reader.
- ``operators``: the operators, by area (feed, master, packing, picklist, receipts,
  reports, quality, catalog, numbering).
- ``plans``: end-to-end jobs, one function per job in ``plans.jobs``, and the DuckDB
  reference SQL that states what each job returns.
- ``streaming``: the restartable streaming versions of tote splitting, receipt sync and
  catalog inserts.
"""

__all__ = ["config", "schemas", "session"]
