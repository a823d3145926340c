"""Runnable jobs ``(spark, data_folder) -> DataFrame`` over the payment,
cardholder and alert tables, each beside the SQL statement of its result:
reports, preparation, sampling and labels, modeling, approximate answers,
streams, the report runner and the incremental merge."""
