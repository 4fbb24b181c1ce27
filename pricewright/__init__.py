"""pricewright: Spark jobs that turn raw pawn and resale contract records into
clean, model-ready pricing tables.

Layout:

* ``functions``  column expressions for the business rules (grading, year
  decoding, text cleaning, feed value parsing);
* ``operators``  DataFrame-to-DataFrame steps (eligibility, lookups, medians,
  quality checks, upsert, reconciliation, sketches);
* ``sources``    readers and writers (Parquet tables, CSV, JSON documents,
  landed report responses, JDBC, versioned publishing);
* ``plans``      end-to-end jobs built from the above;
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
