"""DuckDB reference queries for testing the evaluation jobs."""

# Parquet statistics ignore NaN, so DuckDB may optimise away the range filter and keep NaN rows.
HAS_VALID_PROBABILITY = "probability BETWEEN 0 AND 1 AND NOT isnan(probability)"

PREDICTIONS = f"""
    SELECT DISTINCT *, (probability > 0.5)::INT AS prediction FROM model_predictions
    WHERE label IN (0, 1) AND {HAS_VALID_PROBABILITY}"""

TEST_PREDICTIONS = f"SELECT * FROM ({PREDICTIONS}) WHERE fold IS NULL"

F1 = "coalesce(2 * sum(label * prediction) / nullif(sum(label + prediction), 0), 0)"

MODEL_TEST_METRICS = f"""
    WITH ranked AS (
        SELECT *, rank() OVER (PARTITION BY model ORDER BY probability)
                  + (count(*) OVER (PARTITION BY model, probability) - 1) / 2 AS midrank
        FROM ({TEST_PREDICTIONS}))
    SELECT model, count(*) AS test_rows, avg((label = prediction)::INT) AS accuracy,
           coalesce(avg(label) FILTER (prediction = 1), 0) AS precision,
           coalesce(avg(prediction) FILTER (label = 1), 0) AS recall, {F1} AS f1_score,
           coalesce((sum(label * midrank) - sum(label) * (sum(label) + 1) / 2)
                        / nullif(sum(label) * sum(1 - label), 0),
                    IF(regexp_matches(model, 'MLP|CNN'), 0.5, 0)) AS auc_roc
    FROM ranked GROUP BY model"""

MODEL_CV_SCORES = f"""
    SELECT model, count(*)::INT AS fold_count, avg(f1) AS cv_mean, stddev_pop(f1) AS cv_std
    FROM (SELECT model, {F1} AS f1 FROM ({PREDICTIONS}) WHERE fold IS NOT NULL GROUP BY model, fold)
    GROUP BY model"""

MODEL_COMPARISON = f"""
    SELECT model, IF(regexp_matches(model, 'MLP|CNN'), 'Neural Network', 'Baseline') AS model_type,
           CASE WHEN regexp_matches(model, 'Tree|Forest') THEN 'Tree-based'
                WHEN regexp_matches(model, 'Regression|Linear') THEN 'Linear'
                WHEN regexp_matches(model, 'Bayes|Naive') THEN 'Probabilistic'
                WHEN regexp_matches(model, 'k-NN|Neighbors') THEN 'Instance-based'
                ELSE 'Neural Network' END AS model_family,
           accuracy, precision, recall, f1_score, auc_roc,
           coalesce(IF(model_type = 'Baseline', cv_mean, NULL), f1_score) AS cv_score,
           (row_number() OVER (ORDER BY f1_score DESC, model))::INT AS f1_rank
    FROM ({MODEL_TEST_METRICS}) LEFT JOIN ({MODEL_CV_SCORES}) USING (model)"""

MODEL_FAMILY_SCORES = f"""
    SELECT model_family, count(*)::INT AS model_count, avg(f1_score) AS mean_f1,
           arg_min(model, f1_rank) AS best_model, arg_min(f1_score, f1_rank) AS best_f1
    FROM ({MODEL_COMPARISON}) GROUP BY model_family"""

THRESHOLD_COUNTS = f"""
    SELECT DISTINCT model, dense_rank() OVER down AS point, probability AS threshold,
           sum(label) OVER down AS hits, sum(1 - label) OVER down AS false_alarms,
           sum(label) OVER (PARTITION BY model) AS positives,
           sum(1 - label) OVER (PARTITION BY model) AS negatives
    FROM ({TEST_PREDICTIONS}) WINDOW down AS (PARTITION BY model ORDER BY probability DESC)"""

MODEL_ROC_CURVES = f"""
    WITH points AS (
        SELECT model, point, threshold, false_alarms / negatives AS false_positive_rate,
               hits / positives AS true_positive_rate
        FROM ({THRESHOLD_COUNTS}) WHERE positives > 0 AND negatives > 0)
    SELECT * FROM points UNION ALL SELECT DISTINCT model, 0, NULL, 0, 0 FROM points"""

MODEL_PR_CURVES = f"""
    WITH points AS (
        SELECT model, point, threshold, hits / (hits + false_alarms) AS precision,
               hits / positives AS recall
        FROM ({THRESHOLD_COUNTS})
        WHERE positives > 0
          AND model IN (SELECT model FROM ({MODEL_COMPARISON}) WHERE f1_rank <= 3)),
    strips AS (
        SELECT *, (recall - lag(recall) OVER along)
                  * (precision + lag(precision) OVER along) / 2 AS s
        FROM (SELECT * FROM points UNION ALL SELECT DISTINCT model, 0, NULL, 1, 0 FROM points)
        WINDOW along AS (PARTITION BY model ORDER BY point))
    SELECT * EXCLUDE (s), sum(s) OVER (PARTITION BY model) AS pr_auc FROM strips"""

MODEL_CONFUSION_MATRICES = f"""
    SELECT model, label, prediction, count(sample_id) AS sample_count
    FROM (SELECT model, label, prediction
          FROM ({MODEL_COMPARISON}), (VALUES (0), (1)) l(label), (VALUES (0), (1)) p(prediction)
          WHERE f1_rank <= 2)
    LEFT JOIN ({TEST_PREDICTIONS}) USING (model, label, prediction)
    GROUP BY ALL"""

LATE_FUSION = f"""
    SELECT sample_id, min(probability) FILTER (model = 'MLP') AS tabular_probability,
           min(probability) FILTER (model = 'Photo CNN') AS image_probability,
           (tabular_probability + coalesce(image_probability, tabular_probability)) / 2
               AS fused_probability,
           (fused_probability > 0.5)::INT AS prediction
    FROM model_predictions WHERE {HAS_VALID_PROBABILITY}
    GROUP BY sample_id HAVING tabular_probability IS NOT NULL"""
