"""enrichkit: Spark-native reference-data enrichment for party master extracts.

The package is organised by what each layer does:

* ``sources``   - reading header CSV extracts and manifests, writing datasets.
* ``functions`` - column expressions (keys, sentinels, timestamps, splitting).
* ``operators`` - DataFrame-to-DataFrame building blocks (skew-aware joins,
  decoding, lookups with a coarser-key fallback, row filters, profiling).
* ``plans``     - the master party job and the reports built on it.
* ``streaming`` - incremental versions of the contact and record stages.

Everything is expressed with built-in Spark SQL expressions so Catalyst can
prune columns, push filters into scans and keep work inside whole-stage
code generation; no Python UDF runs in any plan.
"""

__version__ = "0.1.0"
