"""cardwatch: card-payment fraud analytics on Apache Spark.

Cleans a raw payment feed, adds calendar features, per-customer spending
baselines and rule-based risk scores, answers fraud reports, selects exact
random samples and stand-in labels, trains and evaluates a class-weighted
random forest with Spark MLlib, and keeps results current from a stream.
"""

__version__ = "0.1.0"
