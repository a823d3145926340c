"""Feature, split, training and evaluation jobs for the fraud model.

The fitted forest is kept for the life of the Spark session (per data
folder) and saved under the checkpoint folder, so scoring and importances
reuse one fit instead of training again.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import evaluation as E
from cardwatch.operators import features as X
from cardwatch.operators import model as M
from cardwatch.operators.enrich import calendar_features, customer_baseline, risk_score_column
from cardwatch.operators.cleaning import clean_payments, dedupe_payments
from cardwatch.plans import inputs
from cardwatch.plans.sql_parts import FEATURE_NAMES, FEATURES_CTE, SPLIT_CTE, pct, r2
from cardwatch.schemas import TRANSACTION_COLUMNS
from cardwatch.sources import sinks
from cardwatch.sources.workspace import computed_once, output_path

# --------------------------------------------------------------- features


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared transactions, stored: the model jobs read them in
    several passes (codes, percentile, split counts and cuts, features), and
    each pass would otherwise rebuild the de-duplication and baselines."""
    return computed_once(inputs.transactions(spark, data_dir))


def model_features(spark: SparkSession, data_dir: str, tx: DataFrame | None = None) -> DataFrame:
    """Prepared transactions with all seven derived model columns."""
    tx = _prepared(spark, data_dir) if tx is None else tx
    return X.model_features(tx, codes=X.category_codes(tx), cutoff=X.high_amount_cutoff(tx), cutoff_known=True)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of the three category columns, in sorted value order."""
    t = inputs.cleaned(spark, data_dir, "merchant_category", "location", "device_type")
    return X.encode_categories(t).select(
        "transaction_id", "merchant_category_encoded", "location_encoded", "device_type_encoded"
    )


ENCODE_CATEGORIES_SQL = f"""WITH {FEATURES_CTE}
SELECT transaction_id, merchant_category_encoded, location_encoded, device_type_encoded FROM f"""


def time_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night-time and business-hour flags of every payment with a time."""
    timed = inputs.payments(spark, data_dir).filter(F.col("transaction_date").isNotNull())
    p = dedupe_payments(timed, ["transaction_date"])
    return X.time_flags(calendar_features(p)).select("transaction_id", "hour", "is_night", "is_business_hours")


TIME_FLAGS_SQL = """SELECT DISTINCT transaction_id, CAST(hour(transaction_date) AS INTEGER) AS hour,
  CAST(CASE WHEN hour(transaction_date) >= 22 OR hour(transaction_date) <= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_night,
  CAST(CASE WHEN hour(transaction_date) BETWEEN 9 AND 17 THEN 1 ELSE 0 END AS INTEGER) AS is_business_hours
FROM payments WHERE transaction_date IS NOT NULL"""


def amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each amount from its holder's mean, in deviations."""
    t = customer_baseline(inputs.cleaned(spark, data_dir, "customer_id", "amount"))
    return X.amount_zscore(t).select("transaction_id", "amount_zscore")


AMOUNT_ZSCORE_SQL = f"WITH {FEATURES_CTE} SELECT transaction_id, amount_zscore FROM f"


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen model features as doubles and the fraud label."""
    return X.feature_matrix(model_features(spark, data_dir))


FEATURE_MATRIX_SQL = f"WITH {FEATURES_CTE} SELECT * FROM fm"


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact, repeatable 70/30 split that keeps the fraud share."""
    return X.stratified_split(inputs.cleaned(spark, data_dir, "is_fraud")).select("transaction_id", "is_fraud", "split")


STRATIFIED_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT transaction_id, is_fraud, split FROM sp"


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, fraud count and fraud rate on each side of the split."""
    return X.split_summary(stratified_split(spark, data_dir))


SPLIT_SUMMARY_SQL = f"""WITH {SPLIT_CTE}
SELECT split, count(*) AS rows, CAST(sum(is_fraud) AS BIGINT) AS fraud_count,
  {r2(pct('sum(is_fraud)', 'count(*)'))} AS fraud_rate_pct FROM sp GROUP BY split"""


def _test_side(spark: SparkSession, data_dir: str, tx: DataFrame | None = None):
    return X.test_side_condition(inputs.cleaned(spark, data_dir, "is_fraud") if tx is None else tx)


def _split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared transactions with the derived model columns and their split;
    the split cuts are found on the (id, label) columns and applied as a
    condition, with no join."""
    tx = _prepared(spark, data_dir)
    return model_features(spark, data_dir, tx).withColumn("split", X.split_column(_test_side(spark, data_dir, tx)))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features centred and scaled with training-side statistics only."""
    rows = X.feature_matrix(_split_rows(spark, data_dir), "split")
    stats = X.scaling_stats(rows.filter(F.col("split") == "train"))
    return X.standardized_long(rows, stats)


STANDARDIZE_FEATURES_SQL = (
    f"WITH {SPLIT_CTE},\nj AS (SELECT fm.*, sp.split FROM fm JOIN sp ON fm.transaction_id = sp.transaction_id),\n"
    + "st AS (SELECT "
    + ", ".join(
        f"avg({c}) AS m_{c}, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}"
        for c in FEATURE_NAMES
    )
    + " FROM j WHERE split = 'train')\n"
    + "\nUNION ALL\n".join(
        f"SELECT transaction_id, split, '{c}' AS feature, ({c} - m_{c}) / s_{c} AS scaled_value FROM j, st"
        for c in FEATURE_NAMES
    )
)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balancing weights of the training rows."""
    train = stratified_split(spark, data_dir).filter(F.col("split") == "train")
    return X.with_weights(train, X.class_weights(train)).select("transaction_id", "is_fraud", "weight")


BALANCED_WEIGHTS_SQL = f"""WITH {SPLIT_CTE},
tr AS (SELECT * FROM sp WHERE split = 'train'),
c AS (SELECT is_fraud, count(*) AS n FROM tr GROUP BY is_fraud)
SELECT tr.transaction_id, tr.is_fraud,
  CAST((SELECT count(*) FROM tr) AS DOUBLE) / ((SELECT count(*) FROM c) * c.n) AS weight
FROM tr JOIN c ON tr.is_fraud = c.is_fraud"""


# ------------------------------------------------ stand-in predictions


def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-side transactions with rule-score stand-in predictions. The
    id, label and prediction columns are stored, since every metric reads
    them again."""
    tx = _prepared(spark, data_dir)
    pred = E.stand_in_predictions(tx.filter(_test_side(spark, data_dir, tx)))
    return computed_once(
        pred.select("transaction_id", "is_fraud", "risk_score", "fraud_probability", "fraud_prediction", "prediction_correct")
    )


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class, probability and correctness of every test-side row;
    writes the ml_predictions table and the wide CSV export."""
    # Cut-off and codes come from all rows, as in the feature matrix; only then is the test side kept.
    tx = _prepared(spark, data_dir)
    wide = E.stand_in_predictions(X.model_features(tx).filter(_test_side(spark, data_dir, tx)))
    path = output_path(spark, data_dir, "ml_predictions")
    sinks.write_table(E.prediction_rows(wide), path)
    sinks.export_csv(wide, output_path(spark, data_dir, "exports", "test_predictions_csv"))
    return sinks.read_table(spark, path)


PREDICTION_TABLE_SQL = f"""WITH {SPLIT_CTE}
SELECT transaction_id, fraud_prediction, fraud_probability,
  CAST(CASE WHEN fraud_prediction = is_fraud THEN 1 ELSE 0 END AS INTEGER) AS prediction_correct FROM pr"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """TN, FP, FN and TP of the test-side predictions."""
    return E.confusion_matrix(_stand_in(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""WITH {SPLIT_CTE}
SELECT 'TN' AS cell, 0 AS actual, 0 AS predicted, tn AS row_count FROM cm UNION ALL
SELECT 'FP', 0, 1, fp FROM cm UNION ALL SELECT 'FN', 1, 0, fn FROM cm UNION ALL SELECT 'TP', 1, 1, tp FROM cm"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with averages."""
    return E.classification_report(_stand_in(spark, data_dir))


def _d(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) = 0 THEN 0.0 ELSE CAST({a} AS DOUBLE) / ({b}) END)"


def _f(p: str, r: str) -> str:
    return f"(CASE WHEN {p} + {r} = 0 THEN 0.0 ELSE 2 * {p} * {r} / ({p} + {r}) END)"


CLASSIFICATION_REPORT_SQL = f"""WITH {SPLIT_CTE},
m AS (
  SELECT tn, fp, fn, tp, tn + fp + fn + tp AS n, tn + fp AS s0, tp + fn AS s1,
    {_d('tn', 'tn + fn')} AS p0, {_d('tn', 'tn + fp')} AS r0, {_d('tp', 'tp + fp')} AS p1, {_d('tp', 'tp + fn')} AS r1
  FROM cm
),
m2 AS (SELECT *, {_f('p0', 'r0')} AS f0, {_f('p1', 'r1')} AS f1, {_d('tp + tn', 'n')} AS acc FROM m)
SELECT 'Legitimate' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM m2 UNION ALL
SELECT 'Fraud', p1, r1, f1, s1 FROM m2 UNION ALL
SELECT 'accuracy', acc, acc, acc, n FROM m2 UNION ALL
SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM m2 UNION ALL
SELECT 'weighted avg', {_d('p0 * s0 + p1 * s1', 'n')}, {_d('r0 * s0 + r1 * s1', 'n')},
  {_d('f0 * s0 + f1 * s1', 'n')}, n FROM m2"""


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the rule score at every threshold 0-100 on the
    test side, to choose the cut-off of the stand-in predictions."""
    return E.rule_threshold_sweep(_stand_in(spark, data_dir), spark)


RULE_THRESHOLD_SWEEP_SQL = f"""WITH {SPLIT_CTE},
pt AS (SELECT tx.risk_score, tx.is_fraud FROM tx JOIN sp ON tx.transaction_id = sp.transaction_id
       WHERE sp.split = 'test'),
g AS (SELECT CAST(range AS INTEGER) AS threshold FROM range(0, 101)),
s AS (
  SELECT g.threshold, count(pt.risk_score) AS predicted_fraud,
    count(*) FILTER (WHERE pt.is_fraud = 1) AS true_positives
  FROM g LEFT JOIN pt ON pt.risk_score >= g.threshold GROUP BY g.threshold
),
a AS (SELECT count(*) FILTER (WHERE is_fraud = 1) AS all_pos FROM pt)
SELECT threshold, predicted_fraud, true_positives,
  CAST(true_positives AS DOUBLE) / NULLIF(predicted_fraud, 0) AS precision,
  CAST(true_positives AS DOUBLE) / NULLIF(all_pos, 0) AS recall,
  CASE WHEN CAST(true_positives AS DOUBLE) / NULLIF(predicted_fraud, 0) + CAST(true_positives AS DOUBLE) / NULLIF(all_pos, 0) > 0
    THEN 2 * (CAST(true_positives AS DOUBLE) / NULLIF(predicted_fraud, 0)) * (CAST(true_positives AS DOUBLE) / NULLIF(all_pos, 0))
      / (CAST(true_positives AS DOUBLE) / NULLIF(predicted_fraud, 0) + CAST(true_positives AS DOUBLE) / NULLIF(all_pos, 0)) END AS f1
FROM s, a ORDER BY threshold"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of the test-side fraud probabilities."""
    return E.roc_auc(_stand_in(spark, data_dir))


ROC_AUC_SQL = f"WITH {SPLIT_CTE} SELECT roc_auc FROM auc"


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-row metrics table; written and exported as CSV."""
    tx = inputs.cleaned(spark, data_dir, "is_fraud")
    metrics = E.model_metrics(tx, _stand_in(spark, data_dir))
    path = output_path(spark, data_dir, "model_metrics")
    sinks.write_table(metrics, path)
    stored = sinks.read_table(spark, path)
    sinks.export_csv(stored, output_path(spark, data_dir, "exports", "model_metrics_csv"))
    return stored


MODEL_METRICS_SQL = f"""WITH {SPLIT_CTE},
w AS (SELECT count(*) AS n, sum(is_fraud) AS f FROM t)
SELECT 'Total Transactions' AS metric, CAST(n AS DOUBLE) AS value FROM w UNION ALL
SELECT 'Fraudulent Transactions', CAST(f AS DOUBLE) FROM w UNION ALL
SELECT 'Fraud Rate %', {r2(pct('f', 'n'))} FROM w UNION ALL
SELECT 'Model Accuracy', {r2(pct('tp + tn', 'tn + fp + fn + tp'))} FROM cm UNION ALL
SELECT 'ROC-AUC Score', round(roc_auc + sign(roc_auc) * 1e-12, 4) FROM auc UNION ALL
SELECT 'True Positives', CAST(tp AS DOUBLE) FROM cm UNION ALL
SELECT 'False Positives', CAST(fp AS DOUBLE) FROM cm UNION ALL
SELECT 'True Negatives', CAST(tn AS DOUBLE) FROM cm UNION ALL
SELECT 'False Negatives', CAST(fn AS DOUBLE) FROM cm"""


# ------------------------------------------------------------------ forest

_MODELS: dict[tuple, PipelineModel] = {}
_ROWS: dict[tuple, DataFrame] = {}


def _payments_version(spark: SparkSession, data_dir: str) -> tuple:
    """Identifies the session and the current files of the payments table, so
    that rows and model are rebuilt once the payments change."""
    files = inputs.payments(spark, data_dir).select(
        F.xxhash64("_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size").alias("f")
    ).distinct()
    seen = files.agg(F.count("*"), F.bit_xor("f")).first()
    return (spark.sparkContext.applicationId, data_dir, *seen)


def transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared transactions with derived model columns and split. Baselines,
    percentile and split cuts are worked out once per session and data folder;
    fitting, scoring and exports only apply them to the stored transactions."""
    key = _payments_version(spark, data_dir)
    if key not in _ROWS:
        _ROWS[key] = _split_rows(spark, data_dir)
    return _ROWS[key]


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with their split."""
    return X.feature_matrix(transaction_rows(spark, data_dir), "split")


def _training_rows(rows: DataFrame) -> DataFrame:
    train = rows.filter(F.col("split") == "train")
    return X.with_weights(train, X.class_weights(train))


def fitted_forest(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The forest fitted on the training side of ``data_dir``, fitted once per
    session and saved under the checkpoint folder."""
    key = _payments_version(spark, data_dir)
    if key not in _MODELS:
        model = M.fit_forest(_training_rows(model_rows(spark, data_dir)))
        model.write().overwrite().save(output_path(spark, data_dir, "models", "forest"))
        _MODELS[key] = model
    return _MODELS[key]


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-weighted forest; one summary row per tree."""
    return M.tree_summary(spark, fitted_forest(spark, data_dir))


def _scored_test(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = model_rows(spark, data_dir).filter(F.col("split") == "test")
    return M.score(fitted_forest(spark, data_dir), rows)


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest predictions for every test-side payment; writes the
    ml_predictions table of the forest (id, prediction, probability, correctness)."""
    scored = computed_once(
        _scored_test(spark, data_dir)
        .select("transaction_id", "is_fraud", "fraud_prediction", "fraud_probability", "prediction_correct")
    )
    sinks.write_table(E.prediction_rows(scored), output_path(spark, data_dir, "forest", "ml_predictions"))
    return scored


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each feature, largest first; exported as CSV."""
    imp = M.importances(spark, fitted_forest(spark, data_dir))
    sinks.export_csv(imp, output_path(spark, data_dir, "exports", "feature_importance_csv"))
    return imp


def export_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's test-side predictions with all transaction and feature
    columns, written as CSV and read back, so that dashboards can slice model
    errors by customer, time, category, location and device. Baselines, codes
    and the percentile come from all payments; nulls stay null."""
    derived = [
        "merchant_category_encoded", "location_encoded", "device_type_encoded",
        "is_night", "is_business_hours", "amount_zscore", "is_high_amount",
    ]
    rows = transaction_rows(spark, data_dir).filter("split = 'test'")
    scored = _scored_test(spark, data_dir).select(
        "transaction_id", "fraud_prediction", "fraud_probability", "prediction_correct"
    )
    wide = rows.select(*TRANSACTION_COLUMNS, *derived).join(scored, "transaction_id")
    path = output_path(spark, data_dir, "exports", "test_predictions_forest_csv")
    sinks.export_csv(wide, path)
    return sinks.read_csv(spark, path, wide.schema)


def train_and_evaluate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payments to a trained forest: fit, score the test side, write
    predictions and metrics, export predictions, importances and metrics."""
    scored = score_transactions(spark, data_dir)
    tx = inputs.cleaned(spark, data_dir, "is_fraud")
    metrics = E.model_metrics(tx, scored)
    path = output_path(spark, data_dir, "forest", "model_metrics")
    sinks.write_table(metrics, path)
    stored = sinks.read_table(spark, path)
    sinks.export_csv(stored, output_path(spark, data_dir, "exports", "forest_metrics_csv"))
    export_test_predictions(spark, data_dir)
    feature_importance(spark, data_dir)
    return stored


def leakage_free_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate with every fitted statistic (baselines, codes,
    percentile cut-off, scaling) taken from training rows only; test rows of
    customers or categories unseen in training get NULL, filled with 0."""
    t = calendar_features(clean_payments(inputs.payments(spark, data_dir)))
    split = X.split_column(X.test_side_condition(t))
    sp = t.withColumn("split", split)
    train = sp.filter(F.col("split") == "train")
    stats = train.groupBy("customer_id").agg(
        F.avg("amount").alias("avg_amount"),
        F.stddev_samp("amount").alias("std_amount"),
        F.count("amount").alias("transaction_count"),
    )
    with_base = sp.join(stats, "customer_id", "left").withColumn("risk_score", risk_score_column())
    feats = X.model_features(
        with_base, codes=X.category_codes(train), cutoff=X.high_amount_cutoff(train), cutoff_known=True
    )
    fm = computed_once(X.feature_matrix(feats).withColumn("split", split))
    scaling = X.scaling_stats(fm.filter(F.col("split") == "train"))
    scaled = X.standardize(fm, scaling)
    model = M.fit_forest(_training_rows(scaled))
    scored = M.score(model, scaled.filter(F.col("split") == "test"))
    return scored.select("transaction_id", "is_fraud", "fraud_prediction", "fraud_probability")
