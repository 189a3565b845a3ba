"""DuckDB reference queries for testing the exact clustering jobs."""

from larder.plans.recipes_sql import RECIPE_DATASET

Z_SCORE_COLUMNS = "nutrition_z, affordability_z, time_z, popularity_z"

FEATURES_WITH_DIFFICULTY = f"""
    WITH renamed AS (
        SELECT recipe_id, difficulty_encoded, nutrition_score AS nutrition_z,
               affordability_score AS affordability_z, time_efficiency AS time_z,
               popularity_score AS popularity_z
        FROM ({RECIPE_DATASET})),
    centred AS (
        SELECT recipe_id, difficulty_encoded,
               coalesce(COLUMNS('.*_z') - avg(COLUMNS('.*_z')) OVER (), 0) AS "\\0"
        FROM renamed)
    SELECT recipe_id, difficulty_encoded,
           COLUMNS('.*_z') / nullif(stddev_pop(COLUMNS('.*_z')) OVER (), 0) AS "\\0"
    FROM centred"""

CLUSTER_FEATURES = (
    f"SELECT recipe_id, {Z_SCORE_COLUMNS} FROM ({FEATURES_WITH_DIFFICULTY})"
)

POINTS_AND_CENTRES = f"""
    points AS (
        SELECT recipe_id, difficulty_encoded,
               list_transform([{Z_SCORE_COLUMNS}], lambda z: coalesce(z, 0)) AS p
        FROM ({FEATURES_WITH_DIFFICULTY})),
    centres AS (
        SELECT difficulty_encoded AS centre, count(*) AS members,
               [avg(p[1]), avg(p[2]), avg(p[3]), avg(p[4])] AS c
        FROM points GROUP BY centre)"""

NEAREST_CENTRE_ASSIGNMENT = f"""
    WITH {POINTS_AND_CENTRES}
    SELECT recipe_id, difficulty_encoded, centre, list_distance(p, c) AS distance
    FROM points, centres
    QUALIFY row_number() OVER (PARTITION BY recipe_id ORDER BY distance, centre) = 1"""

CLUSTER_SEPARATION_SCORES = f"""
    WITH {POINTS_AND_CENTRES},
    reach AS (
        SELECT x.recipe_id, y.difficulty_encoded,
               x.difficulty_encoded = y.difficulty_encoded AS own,
               avg(list_distance(x.p, y.p) ** 2) AS d
        FROM points x JOIN points y ON x.recipe_id != y.recipe_id GROUP BY ALL),
    sides AS (
        SELECT min(d) FILTER (own) AS a, min(d) FILTER (NOT own) AS b FROM reach GROUP BY recipe_id)
    SELECT count(*) AS recipe_count, count(DISTINCT centre)::INT AS cluster_count,
           sum(list_distance(p, c) ** 2) AS within_ss, sum(list_dot_product(c, c)) AS between_ss,
           (between_ss / (cluster_count - 1)) / (within_ss / (recipe_count - cluster_count))
               AS calinski_harabasz,
           (SELECT avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) FROM sides)
               AS squared_silhouette
    FROM points JOIN centres ON centre = difficulty_encoded"""

CONTRIBUTOR_SEPARATION_SCORES = f"""
    WITH points AS (
        SELECT recipe_id, contributor_id, list_transform([{Z_SCORE_COLUMNS}], lambda z: coalesce(z, 0)) AS p
        FROM ({FEATURES_WITH_DIFFICULTY}) JOIN raw_recipes ON id = recipe_id
        WHERE contributor_id IS NOT NULL),
    centres AS (
        SELECT contributor_id, [avg(p[1]), avg(p[2]), avg(p[3]), avg(p[4])] AS c
        FROM points GROUP BY contributor_id),
    overall AS (SELECT [avg(p[1]), avg(p[2]), avg(p[3]), avg(p[4])] AS middle FROM points),
    reach AS (
        SELECT x.recipe_id, y.contributor_id, x.contributor_id = y.contributor_id AS own,
               avg(list_distance(x.p, y.p) ** 2) AS d
        FROM points x JOIN points y ON x.recipe_id != y.recipe_id GROUP BY ALL),
    sides AS (
        SELECT min(d) FILTER (own) AS a, min(d) FILTER (NOT own) AS b FROM reach GROUP BY recipe_id)
    SELECT count(*) AS recipe_count, count(DISTINCT contributor_id)::INT AS cluster_count,
           sum(list_distance(p, c) ** 2) AS within_ss,
           sum(list_distance(c, middle) ** 2) AS between_ss,
           (between_ss / (cluster_count - 1)) / (within_ss / (recipe_count - cluster_count))
               AS calinski_harabasz,
           (SELECT avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) FROM sides)
               AS squared_silhouette
    FROM points JOIN centres USING (contributor_id), overall"""
