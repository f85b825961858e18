"""Named jobs over a folder of tables; each is ``job(spark, tables_dir) -> DataFrame``.

* ``reports``      governance views and masks, risk reports, analytics, lookup tools
* ``ingest_jobs``  typed load, tagging and writing of the base tables
* ``feed_jobs``    feed normalization, family campaigns, indicator ingestion, export
* ``runbook_jobs`` feature extraction, pattern support, rule synthesis, review, model text
* ``triage_jobs``  batch triage, evaluation, drill-down, evidence views, agent triage
* ``history_jobs`` account timelines, effects of actions, alert bursts, rule drift, training rows, sources
* ``coverage_jobs`` the worth of each rule, new rules for uncovered incidents
* ``stream_jobs``  incremental arrivals, current risk, signal totals, feed and triage
* ``estimates``    approximate reports and the scenario classifier
"""
