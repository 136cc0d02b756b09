"""Vendor alerting over accounts-payable data, as lazy Spark DataFrame jobs.

The package turns an invoice feed and a line-item feed (both versioned: the
same id can arrive again later with corrected values) into a single table of
vendor alerts:

* a vendor billing again after more than 90 days of silence,
* an invoice whose service period reaches more than 90 days past its date,
* a month whose spend is a tier-dependent multiple of the vendor's average,
* a regular monthly (or quarterly) biller that skipped a period.

Every building block is a ``DataFrame -> DataFrame`` function made of Spark
built-ins, so Catalyst plans the whole job, nothing is collected to the
driver, and the same code runs on a laptop or a cluster.

Sub-packages:

``functions``  column expressions (money in cents, calendar keys, CSV fields)
``sources``    readers for the tables and for raw CSV drops
``operators``  the building blocks, the alert rules, the feed and reports
``plans``      batch jobs with side effects: ingest merges, table writes
``streaming``  Structured Streaming versions of ingest and alerting
"""

__version__ = "0.1.0"
