"""stacksmith: batch migration and record consolidation on Spark DataFrames.

The package moves a library's legacy exports (bulk-copy holdings text, CSV
patron and circulation reports, binary MARC catalogue records) into the
tables of a shared catalogue.  Every operator takes DataFrames and returns
DataFrames, so jobs compose with ``DataFrame.transform`` and Catalyst plans
each job as a whole.

Sub-packages:

* ``sources``   - readers and writers for the legacy formats.
* ``functions`` - ``Column`` expressions for cleansing text, prices and dates.
* ``operators`` - generic relational building blocks (ids, duplicates, lookups).
* ``plans``     - the migration jobs built from the pieces above.
* ``llm``       - preparation of training data for language models.
"""

from stacksmith.settings import MigrationSettings

__all__ = ["MigrationSettings"]
