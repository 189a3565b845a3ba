"""Brute-force DuckDB reference queries for testing the closed-form classifiers."""

from larder.operators.labels import MODEL_FEATURES
from larder.plans.examples_sql import EXAMPLES, RECIPE_FOLDS

FEATURE_VECTORS = f"SELECT recipe_id, target, subset, [{', '.join(MODEL_FEATURES)}] AS p FROM ({EXAMPLES})"

NAIVE_BAYES_CLASSIFIER = f"""
    WITH cells AS (
        SELECT recipe_id, target, subset, unnest(p) AS v, generate_subscripts(p, 1) AS feature
        FROM ({FEATURE_VECTORS})),
    train AS (SELECT * FROM cells WHERE subset = 'train'),
    densities AS (
        SELECT target AS class, feature, count(*) AS members, avg(v) AS mean,
               var_pop(v) + 1e-9 * (SELECT max(s) FROM (
                   SELECT var_pop(v) AS s FROM train GROUP BY feature)) AS spread
        FROM train GROUP BY target, feature),
    weights AS (
        SELECT recipe_id, target, class,
               ln(min(members)) - sum(ln(2 * pi() * spread) + (v - mean) ** 2 / spread) / 2 AS w
        FROM cells JOIN densities USING (feature) WHERE subset = 'test' GROUP BY ALL),
    shares AS (
        SELECT recipe_id, target,
               1 / (1 + exp(least(700, min(w) FILTER (class = 0) - min(w) FILTER (class = 1)))) AS s
        FROM weights GROUP BY ALL)
    SELECT recipe_id, target, IF(s < 1e-12, 0, s) AS probability, (s > 0.5)::INT AS prediction
    FROM shares"""

KNN_CLASSIFIER = f"""
    WITH points AS ({FEATURE_VECTORS}),
    nearest AS (
        SELECT x.recipe_id, x.target,
               min({{d: list_distance(x.p, y.p), id: y.recipe_id, vote: y.target}}, 5) AS five
        FROM points x, points y WHERE x.subset = 'test' AND y.subset = 'train' GROUP BY ALL)
    SELECT recipe_id, target, list_transform(five, lambda n: n.id) AS neighbour_ids,
           list_avg(list_transform(five, lambda n: n.vote)) AS probability,
           (probability > 0.5)::INT AS prediction
    FROM nearest"""

MANHATTAN_DISTANCE = " + ".join(
    f"abs(x.{feature} - y.{feature})" for feature in MODEL_FEATURES
)
SQUARED_DISTANCE = " + ".join(
    f"(x.{f} - y.{f}) * (x.{f} - y.{f})" for f in MODEL_FEATURES
)

KNN_GRID_SEARCH = f"""
    WITH points AS (SELECT * FROM ({EXAMPLES}) JOIN ({RECIPE_FOLDS}) USING (recipe_id, target)),
    nearest AS (
        SELECT metric, x.recipe_id, x.target, x.fold,
               min({{d: IF(metric = 'euclidean', sqrt({SQUARED_DISTANCE}), {MANHATTAN_DISTANCE}),
                     id: y.recipe_id, vote: y.target}}, 11) AS voters
        FROM points x JOIN points y ON x.fold != y.fold,
             (VALUES ('euclidean'), ('manhattan')) m(metric)
        GROUP BY ALL),
    votes AS (
        SELECT *, unnest(voters[1:k]) AS n
        FROM nearest, (VALUES (3), (5), (7), (9), (11)) ks(k),
             (VALUES ('uniform'), ('distance')) w(weighting)),
    weighted AS (
        SELECT *, CASE WHEN weighting = 'uniform' THEN 1
                       WHEN voters[1].d = 0 THEN (n.d = 0)::INT ELSE 1 / n.d END AS weight
        FROM votes),
    verdicts AS (
        SELECT metric, k, weighting, fold, recipe_id, target,
               (2 * sum(weight * n.vote) > sum(weight))::INT AS prediction
        FROM weighted GROUP BY ALL),
    folds AS (
        SELECT metric, k, weighting, fold,
               coalesce(2 * sum(target * prediction) / nullif(sum(target + prediction), 0), 0) AS f1
        FROM verdicts GROUP BY ALL)
    SELECT metric, k, weighting, sum(f1) / 5 AS cv_f1,
           row_number() OVER (ORDER BY round(cv_f1, 12) DESC, metric, k, weighting DESC) = 1
               AS is_best
    FROM folds GROUP BY metric, k, weighting"""
