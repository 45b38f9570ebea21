"""metricweave: product and marketing analytics as Spark DataFrame jobs.

Subpackages:

* ``sources``   - declared schemas, readers for the raw tables, table sinks.
* ``functions`` - column expressions (month keys, exact money rounding, UTM
  extraction, missing-answer markers, distribution tails).
* ``operators`` - reusable DataFrame operators (exact quantiles, modes,
  histograms, kernel density, correlation, Poisson bootstrap).
* ``plans``     - the analyses: revenue, ad performance, A/B experiments,
  ads-export exploration and survey analysis.
* ``streaming`` - incremental versions of the revenue, ad spend and
  experiment monitors on Structured Streaming.
"""

__version__ = "0.1.0"
