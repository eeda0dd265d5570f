"""fraudflow: instant-payment fraud detection as Spark DataFrame and Structured Streaming jobs.

The library covers the whole loop a fraud team runs on payment traffic:

* ingest   - decode raw feed messages, validate them, dead-letter the bad ones, archive the rest;
* features - five-minute velocity counts per key type or account, feature-store snapshots,
             point-in-time replay of what the store served, cache lookups with expiry;
* model    - training rows, repeatable splits, a random-forest classifier, PR-AUC, a model registry;
* decide   - the velocity override on top of the model, decision records, audits and monitors.

Every operator is a function from DataFrame to DataFrame built from Spark's own expressions, so the
same code runs on a laptop and on a large cluster, in batch and (where it makes sense) in streams.
"""

__version__ = "0.1.0"
