"""lagoa: Spark DataFrame jobs for a small Brazilian lakehouse.

The package turns raw landed tables (a product catalog, market quotes and
company profiles, census tracts and an online store's purchase export) into
clean, typed and enriched tables.  Every step is a lazy DataFrame transform
that Spark plans, partitions and shuffles; nothing is pulled onto one machine.

Layout:

* ``lagoa.sources``   readers and writers (CSV, catalog tables, provider documents)
* ``lagoa.functions`` column expressions (parsing, rounding, time zones, formats)
* ``lagoa.operators`` reusable DataFrame -> DataFrame operators
* ``lagoa.plans``     the domain jobs built from them (catalog, market, census, store)
* ``lagoa.streaming`` incremental versions of the ingest and quote jobs
"""

__version__ = "0.1.0"
