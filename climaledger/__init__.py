"""climaledger: weather, revenue and calendar analytics as Spark jobs.

Sub-packages:

* ``functions`` - Column expressions (text clean-up, number and date parsing, Pearson r).
* ``sources``   - readers for the stored input tables and raw landing-zone files.
* ``operators`` - generic DataFrame operators (daily panels, lag sweeps, rankings, positions).
* ``plans``     - end-to-end jobs over a data folder, one function per published result.
* ``streaming`` - incremental ingestion of delivered observation lines.
* ``sinks``     - writers that replace earlier output atomically.
"""

__version__ = "0.1.0"
