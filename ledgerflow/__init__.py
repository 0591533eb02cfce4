"""ledgerflow: a Spark-native retail-banking warehouse.

Raw bank exports are cleaned, validated and loaded insert-only into typed core
tables, modelled as a star schema (three dimensions and a transaction fact),
checked by declarative data tests, and analysed.  Every step is a DataFrame
plan; the package holds no engine of its own.

Subpackages:

* ``functions``  column expressions: text stripping, number and date parsing,
  calendar parts and exact decimal rounding.
* ``sources``    raw-table readers, the CSV export reader and the warehouse
  layout (where core tables, quarantine and marts live).
* ``operators``  cleaning, declared rules and validation, data-quality checks,
  cascade deletes, storage layouts, grouping and scoring operators.
* ``plans``      end-to-end jobs: ingest, mart build, analyses and reports.
* ``streaming``  Structured Streaming versions of the ingest and aggregates.
"""

__version__ = "0.1.0"
