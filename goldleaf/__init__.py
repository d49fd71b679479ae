"""goldleaf: a PySpark medallion warehouse for CRM and ERP sales extracts.

Raw feeds land in *bronze*, are cleaned into *silver*, and are modelled into a
*gold* star schema (two dimensions and one fact) that the analytics and
data-quality jobs read.  Every step is a DataFrame transformation built from
Spark's built-in expressions, so Catalyst plans it and the work scales out.

Sub-packages:

* ``functions`` -- column expressions (cleansing rules, date parsing, key normalisation)
* ``operators`` -- reusable DataFrame operators (deduplication, validity ranges,
  dense surrogate keys, joins, checks and profiles)
* ``sources``   -- reading tables and delivered CSV lines, versioned table storage
* ``plans``     -- the silver, gold, analytics, quality and load jobs
* ``streaming`` -- incremental ingestion of arriving feed files
"""

__version__ = "0.1.0"
