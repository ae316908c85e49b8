"""Reference SQL (DuckDB) for scoring, losses, set shapes and generated data.

Views: ``feature_rows``, ``net_weights`` and ``corridor_days``. The hashed
random numbers use the same md5 rule as :mod:`daybook.operators.features`.
"""

_SETS = """sets(preset, set_name, dim) AS (VALUES ('n1', 'bin4_noise', 4), ('n2', 'bin4_logit', 4),
  ('n4', 'reg8_linear', 8), ('n5', 'reg10_noise', 10), ('n6', 'bin10_noise', 10))"""

_VALID = """f.label IS NOT NULL AND NOT isnan(f.label) AND len(f.features) = s.dim
  AND len(list_filter(f.features, lambda v: v IS NULL OR isnan(v))) = 0"""


def _layer(k: int) -> str:
    """One dense layer: x{k} from x{k-1}, ReLU unless it is the preset's last layer."""
    return f"""x{k} AS (
  SELECT preset, row_id,
         list(CASE WHEN L > {k} THEN greatest(z, 0.0)
                   WHEN preset = 'n4' THEN z
                   ELSE 1.0 / (1.0 + exp(-z)) END ORDER BY unit) AS h
  FROM (SELECT x.preset, x.row_id, w.unit, d.L,
               w.bias + list_dot_product(w.weights, x.h) AS z
        FROM x{k - 1} x JOIN w ON w.preset = x.preset AND w.layer = {k}
        JOIN depth d ON d.preset = x.preset)
  GROUP BY preset, row_id)"""


_SCORES_CTE = f"""w AS (SELECT DISTINCT preset, layer, unit, weights, bias FROM net_weights),
depth AS (SELECT preset, max(layer) AS L FROM w GROUP BY preset),
{_SETS},
x0 AS (SELECT s.preset, f.row_id, f.features AS h, f.label
       FROM feature_rows f JOIN sets s USING (set_name) WHERE {_VALID}),
{_layer(1)},
{_layer(2)},
{_layer(3)},
scores AS (
  SELECT x0.preset, x0.row_id, x0.label,
         CASE d.L WHEN 1 THEN x1.h[1] WHEN 2 THEN x2.h[1] ELSE x3.h[1] END AS score
  FROM x0 JOIN depth d USING (preset)
  LEFT JOIN x1 USING (preset, row_id) LEFT JOIN x2 USING (preset, row_id)
  LEFT JOIN x3 USING (preset, row_id))"""

MLP_SCORES_SQL = f"""WITH {_SCORES_CTE}
SELECT preset, row_id, score FROM scores"""

INITIAL_LOSSES_SQL = f"""WITH {_SCORES_CTE}
SELECT preset, CAST(count(*) AS BIGINT) AS n_rows,
       CASE WHEN preset IN ('n1', 'n2') THEN 'bce' ELSE 'mse' END AS loss_kind,
       avg(CASE WHEN preset IN ('n1', 'n2')
                THEN -(label * greatest(CASE WHEN score > 0 THEN ln(score) END, -100.0)
                       + (1 - label) * greatest(CASE WHEN score < 1 THEN ln(1 - score) END,
                                                -100.0))
                ELSE (score - label) * (score - label) END) AS loss
FROM scores GROUP BY preset"""

TRAINING_SET_SHAPES_SQL = """
WITH dims(set_name, dim) AS (VALUES ('bin4_noise', 4), ('bin4_logit', 4), ('reg8_linear', 8),
  ('reg10_noise', 10), ('bin10_noise', 10))
SELECT f.set_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE f.label IS NOT NULL AND NOT isnan(f.label)
            AND len(f.features) = d.dim
            AND len(list_filter(f.features, lambda v: v IS NULL OR isnan(v))) = 0) AS BIGINT)
         AS n_valid,
       CAST(d.dim AS INTEGER) AS n_features
FROM feature_rows f JOIN dims d USING (set_name) GROUP BY f.set_name, d.dim"""


def _uniform(row_id: str, tag: str, seed: int = 1337) -> str:
    return (f"((CAST(('0x' || substr(md5('{seed}:' || CAST({row_id} AS VARCHAR) || ':' || {tag}), "
            f"1, 13)) AS BIGINT) + 0.5) / 4503599627370496.0)")


def _normal(row_id: str, tag: str) -> str:
    u1 = _uniform(row_id, f"({tag}) || '/u1'")
    u2 = _uniform(row_id, f"({tag}) || '/u2'")
    return f"(sqrt(-2.0 * ln({u1})) * cos(2.0 * pi() * {u2}))"


_GENERATED_CTE = f"""s AS (SELECT row_id, features FROM feature_rows WHERE set_name = 'bin4_logit'),
dim AS (SELECT len(features) AS d FROM s GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
gen AS (SELECT row_id AS id,
               list_transform(
                   range(0, (SELECT d FROM dim)),
                   lambda j: {_normal('row_id', "'x' || CAST(j AS VARCHAR)")}) AS features
        FROM s)"""

NORMAL_FEATURES_SQL = f"""WITH {_GENERATED_CTE}
SELECT id, features FROM gen"""

RANDOM_LABELS_SQL = f"""WITH {_GENERATED_CTE}
SELECT id, features, CASE WHEN {_uniform('id', "'label'")} > 0.5 THEN 1.0 ELSE 0.0 END AS label
FROM gen"""

LINEAR_TARGET_SQL = f"""WITH {_GENERATED_CTE},
params AS (SELECT list_transform(range(0, (SELECT max(len(features)) FROM gen)),
                                 lambda j: {_normal('-1', "'w' || CAST(j AS VARCHAR)")}) AS w,
                  {_normal('-1', "'b'")} AS b)
SELECT id, features, w, b,
       list_dot_product(features, w) + b + 0.5 * {_normal('id', "'noise'")} AS label
FROM gen, params"""

LOGISTIC_LABELS_SQL = f"""WITH {_GENERATED_CTE},
n AS (SELECT id, features, 0.3 * {_normal('id', "'noise'")} AS noise FROM gen)
SELECT id, features, noise,
       CASE WHEN 0.8 * features[1] + 0.6 * features[2] + 0.7 * features[3]
                 + 0.5 * features[4] - 1.0 + noise > 0 THEN 1.0 ELSE 0.0 END AS label
FROM n"""
