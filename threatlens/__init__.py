"""threatlens: threat-intelligence and incident-triage analytics on Apache Spark.

Every operator is a DataFrame transformation. Sub-packages:

* ``sources``   typed loads of the base tables and the raw feed, and the sinks;
* ``functions`` column expressions and SQL functions (masks, bands, text matching);
* ``operators`` governance, lookup tools, analytics, feed normalization,
  runbook mining, triage, evaluation and the approximate reports;
* ``plans``     named jobs that read a folder of tables and compose operators;
* ``streaming`` the incremental forms of triage and the running reports.
"""

__version__ = "0.1.0"
