"""furrow: plan-versus-actual cash analytics for farms, built on Spark DataFrames.

Subpackages:

* ``functions`` - reusable column expressions (labels, exact percentages, date parsing, keyed hashes).
* ``sources``   - table readers, CSV and JDBC connectors, versioned publishing, the validated load.
* ``operators`` - the reports and table jobs: ledger KPIs, debt, invoices, crops, payroll, audits, privacy.
* ``plans``     - multi-step jobs composed from operators (scorecard, consolidated ledger, forecasts).
* ``streaming`` - Structured Streaming versions of the boards and upserts.

Every job is a function from DataFrames (plus plain parameters) to a DataFrame. Only loaders and sinks run actions.
"""

__version__ = "0.1.0"
