"""mercato: shop analytics, recommendation, profiling and modelling as Spark jobs.

Subpackages:

* ``sources``    - readers and writers (declared-schema shop tables, CSV uploads, wide rating files).
* ``functions``  - reusable column expressions (missing cells, exact rounding, value text).
* ``operators``  - DataFrame-in, DataFrame-out operators (shop queries, recommender, profiling,
  preparation, metrics, models).
* ``plans``      - end-to-end jobs that take ``(spark, folder)`` and wire tables to operators.
* ``streaming``  - Structured Streaming jobs with checkpointed, idempotent sinks.
"""

__version__ = "0.1.0"
