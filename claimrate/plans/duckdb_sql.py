"""The jobs' results stated as DuckDB SQL over the stored tables.

Each constant computes what the job of the same purpose returns, written
independently of the Spark plan (global window functions, ``NTILE``, row-level
split search) so that comparing the two checks the distributed version. The
tables are views named ``policy_records``, ``policy_csv_lines`` and
``score_requests``.
"""

from __future__ import annotations

_POLICY_COLUMNS = (
    "IDpol, ClaimNb, Exposure, Area, VehPower, VehAge, DrivAge, BonusMalus, VehBrand, VehGas, Density, Region"
)

# Split scores within this relative distance are a tie (the lower position wins).
_TOL = "1e-12"

_DISTINCT_ROWS = f"""
distinct_rows AS (
  SELECT {_POLICY_COLUMNS}, count(*) AS copies
  FROM policy_records
  GROUP BY ALL
)"""

_ELIGIBLE = f"""
{_DISTINCT_ROWS},
eligible AS (
  SELECT {_POLICY_COLUMNS}
  FROM distinct_rows
  WHERE IDpol IN (SELECT IDpol FROM distinct_rows GROUP BY IDpol HAVING count(*) = 1)
    AND ClaimNb >= 0 AND Exposure > 0
)"""

_SPLIT = f"""
{_ELIGIBLE},
ranked AS (
  SELECT *, row_number() OVER (ORDER BY md5('split:' || CAST(IDpol AS VARCHAR)), IDpol) AS split_rank
  FROM eligible
),
split AS (
  SELECT r.*, r.split_rank <= (SELECT (count(*) + 4) // 5 FROM eligible) AS is_test
  FROM ranked r
),
folds AS (
  SELECT s.*, ntile(5) OVER (ORDER BY split_rank) AS fold FROM split s WHERE NOT is_test
),
train AS (SELECT * FROM split WHERE NOT is_test)"""

_VOCABULARY = f"""
{_SPLIT},
levels AS (
  SELECT DISTINCT 1 AS fno, 'Area' AS feature, Area AS level FROM train
  UNION ALL SELECT DISTINCT 2, 'VehBrand', VehBrand FROM train
  UNION ALL SELECT DISTINCT 3, 'VehGas', VehGas FROM train
  UNION ALL SELECT DISTINCT 4, 'Region', Region FROM train
),
vocab AS (
  SELECT fno, feature, level,
         CAST(row_number() OVER (PARTITION BY fno ORDER BY level ASC NULLS LAST) - 1 AS INTEGER) AS level_index,
         CAST(row_number() OVER (ORDER BY fno, level ASC NULLS LAST) - 1 AS INTEGER) AS position
  FROM levels
),
train_long AS (
  SELECT IDpol, 1 AS fno, Area AS level FROM train
  UNION ALL SELECT IDpol, 2, VehBrand FROM train
  UNION ALL SELECT IDpol, 3, VehGas FROM train
  UNION ALL SELECT IDpol, 4, Region FROM train
),
enc AS (
  SELECT t.IDpol, v.position
  FROM train_long t JOIN vocab v ON t.fno = v.fno AND t.level IS NOT DISTINCT FROM v.level
)"""

_REQUESTS = """
requests AS (
  SELECT * FROM score_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
),
req_long AS (
  SELECT request_id, 1 AS fno, 'Area' AS feature, Area AS level FROM requests
  UNION ALL SELECT request_id, 2, 'VehBrand', VehBrand FROM requests
  UNION ALL SELECT request_id, 3, 'VehGas', VehGas FROM requests
  UNION ALL SELECT request_id, 4, 'Region', Region FROM requests
)"""

POLICY_TABLE_SQL = f"SELECT {_POLICY_COLUMNS} FROM policy_records"

CLAIM_FREQUENCY_SQL = """
SELECT IDpol, ClaimNb, Exposure, ClaimNb / NULLIF(Exposure, 0) AS Claim_Freq FROM policy_records
"""

FEATURES_AND_TARGET_SQL = f"""
WITH {_ELIGIBLE}
SELECT IDpol, VehPower, VehAge, DrivAge, BonusMalus, Density, Exposure, Area, VehBrand, VehGas, Region,
       ClaimNb / Exposure AS Claim_Freq
FROM eligible
"""

EXPOSURE_WEIGHT_SQL = f"""
WITH {_ELIGIBLE}
SELECT IDpol, VehPower, VehAge, DrivAge, BonusMalus, Density, Area, VehBrand, VehGas, Region,
       Exposure AS weight, ClaimNb / Exposure AS Claim_Freq
FROM eligible
"""

DUPLICATE_POLICY_IDS_SQL = f"""
WITH {_DISTINCT_ROWS}
SELECT IDpol, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions, count(*) >= 2 AS is_conflict
FROM distinct_rows
GROUP BY IDpol
HAVING sum(copies) >= 2
"""

TRAINING_ROW_CHECKS_SQL = f"""
WITH {_ELIGIBLE},
conflicted AS (SELECT IDpol FROM distinct_rows GROUP BY IDpol HAVING count(*) >= 2)
SELECT 'null_claimnb' AS "check", count(*) AS n_rows FROM policy_records WHERE ClaimNb IS NULL
UNION ALL SELECT 'negative_claimnb', count(*) FROM policy_records WHERE ClaimNb < 0
UNION ALL SELECT 'null_exposure', count(*) FROM policy_records WHERE Exposure IS NULL
UNION ALL SELECT 'zero_exposure', count(*) FROM policy_records WHERE Exposure = 0
UNION ALL SELECT 'negative_exposure', count(*) FROM policy_records WHERE Exposure < 0
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM policy_records) - (SELECT count(*) FROM distinct_rows)
UNION ALL SELECT 'conflicting_idpol', count(*) FROM distinct_rows WHERE IDpol IN (SELECT IDpol FROM conflicted)
UNION ALL SELECT 'null_category', count(*) FROM policy_records
  WHERE Area IS NULL OR VehBrand IS NULL OR VehGas IS NULL OR Region IS NULL
UNION ALL SELECT 'eligible', count(*) FROM eligible
"""

SET_ASIDE_ROWS_SQL = f"""
WITH {_DISTINCT_ROWS},
versions AS (SELECT IDpol, count(*) AS n_versions FROM distinct_rows GROUP BY IDpol),
repeats AS (
  SELECT {_POLICY_COLUMNS}, 'repeated_row' AS reason, unnest(range(copies - 1)) AS extra_copy
  FROM distinct_rows
),
firsts AS (
  SELECT d.*,
         CASE WHEN v.n_versions >= 2 THEN 'conflicting_idpol'
              WHEN d.ClaimNb IS NULL OR d.ClaimNb < 0 THEN 'bad_claimnb'
              WHEN d.Exposure IS NULL OR d.Exposure <= 0 THEN 'bad_exposure' END AS reason
  FROM distinct_rows d JOIN versions v USING (IDpol)
)
SELECT {_POLICY_COLUMNS}, reason FROM repeats
UNION ALL
SELECT {_POLICY_COLUMNS}, reason FROM firsts WHERE reason IS NOT NULL
"""

PORTFOLIO_TOTALS_SQL = f"""
WITH {_ELIGIBLE}
SELECT count(*) AS n_policies,
       CAST(coalesce(sum(ClaimNb), 0) AS BIGINT) AS total_claims,
       coalesce(sum(Exposure), 0.0) AS total_exposure,
       sum(ClaimNb) / sum(Exposure) AS claim_frequency
FROM eligible
"""

LEVEL_EXPOSURE_PROFILE_SQL = f"""
WITH {_ELIGIBLE},
long AS (
  SELECT 'Area' AS feature, Area AS level, ClaimNb, Exposure FROM eligible
  UNION ALL SELECT 'VehBrand', VehBrand, ClaimNb, Exposure FROM eligible
  UNION ALL SELECT 'VehGas', VehGas, ClaimNb, Exposure FROM eligible
  UNION ALL SELECT 'Region', Region, ClaimNb, Exposure FROM eligible
)
SELECT feature, level, count(*) AS n_policies, CAST(sum(ClaimNb) AS BIGINT) AS claims,
       sum(Exposure) AS exposure, sum(ClaimNb) / sum(Exposure) AS rate
FROM long
GROUP BY feature, level
"""

EXPOSURE_CELLS_SQL = f"""
WITH {_ELIGIBLE}
SELECT Area, VehBrand, VehGas, Region, count(*) AS n_policies, CAST(sum(ClaimNb) AS BIGINT) AS claims,
       sum(Exposure) AS exposure, sum(ClaimNb) / sum(Exposure) AS rate
FROM eligible
GROUP BY Area, VehBrand, VehGas, Region
"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH {_SPLIT}
SELECT IDpol, CAST(split_rank AS BIGINT) AS split_rank, is_test FROM split
"""

KFOLD_ASSIGN_SQL = f"""
WITH {_SPLIT}
SELECT IDpol, CAST(fold AS INTEGER) AS fold FROM folds
"""

SPLIT_SUMMARY_SQL = f"""
WITH {_SPLIT}
SELECT CASE WHEN is_test THEN 'test' ELSE 'train' END AS split, count(*) AS n_policies,
       CAST(sum(ClaimNb) AS BIGINT) AS claims, sum(Exposure) AS exposure, sum(ClaimNb) / sum(Exposure) AS rate
FROM split
GROUP BY 1
"""

FOLD_SUMMARY_SQL = f"""
WITH {_SPLIT}
SELECT CAST(fold AS INTEGER) AS fold, count(*) AS n_policies, CAST(sum(ClaimNb) AS BIGINT) AS claims,
       sum(Exposure) AS exposure, sum(ClaimNb) / sum(Exposure) AS rate
FROM folds
GROUP BY fold
"""

CATEGORY_VOCABULARY_SQL = f"""
WITH {_VOCABULARY}
SELECT feature, level, level_index, position FROM vocab
"""

ONE_HOT_ENCODE_SQL = f"""
WITH {_VOCABULARY}
SELECT t.IDpol, v.feature, v.position
FROM train_long t JOIN vocab v ON t.fno = v.fno AND t.level IS NOT DISTINCT FROM v.level
"""

FEATURE_VECTOR_SQL = f"""
WITH {_VOCABULARY}
SELECT IDpol, CAST((SELECT count(*) FROM vocab) AS INTEGER) AS vector_size,
       list(position ORDER BY position) AS active_positions
FROM enc
GROUP BY IDpol
"""

ONE_HOT_ENCODE_LENIENT_SQL = f"""
WITH {_VOCABULARY}, {_REQUESTS}
SELECT r.request_id, r.feature, v.position
FROM req_long r LEFT JOIN vocab v ON r.fno = v.fno AND r.level IS NOT DISTINCT FROM v.level
"""

REQUEST_UNSEEN_LEVELS_SQL = f"""
WITH {_VOCABULARY}, {_REQUESTS}
SELECT r.request_id, r.feature, r.level
FROM req_long r LEFT JOIN vocab v ON r.fno = v.fno AND r.level IS NOT DISTINCT FROM v.level
WHERE v.position IS NULL
"""

REQUEST_FRAME_SQL = f"""
WITH {_REQUESTS}
SELECT request_id, VehPower, VehAge, DrivAge, BonusMalus, Exposure, Area, VehBrand, VehGas, Region FROM requests
"""

REQUEST_DUPLICATE_DELIVERIES_SQL = """
SELECT request_id, min(requested_at) AS requested_at, count(*) AS n_deliveries,
       count(DISTINCT received_at) AS n_distinct_receipts,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM score_requests
GROUP BY request_id
HAVING count(*) >= 2
"""

_AREA_RATE_SCORED = f"""
WITH {_SPLIT},
rates AS (SELECT Area, sum(ClaimNb) / sum(Exposure) AS rate FROM train GROUP BY Area),
overall AS (SELECT sum(ClaimNb) / sum(Exposure) AS rate FROM train),
scored AS (
  SELECT t.ClaimNb / t.Exposure AS y, t.Exposure AS w, coalesce(r.rate, (SELECT rate FROM overall)) AS p
  FROM split t LEFT JOIN rates r ON t.Area IS NOT DISTINCT FROM r.Area
  WHERE t.is_test
)"""

AREA_RATE_R2_UNWEIGHTED_SQL = f"""
{_AREA_RATE_SCORED},
stats AS (SELECT count(*) AS n, avg(y) AS ybar, min(y) AS ymin, max(y) AS ymax, max(abs(y - p)) AS maxerr FROM scored),
sums AS (
  SELECT sum((s.y - s.p) * (s.y - s.p)) AS sse, sum((s.y - t.ybar) * (s.y - t.ybar)) AS sst
  FROM scored s, stats t
)
SELECT n, CASE WHEN ymin = ymax THEN (CASE WHEN maxerr = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END AS r2
FROM stats, sums
"""

AREA_RATE_R2_WEIGHTED_SQL = f"""
{_AREA_RATE_SCORED},
stats AS (
  SELECT count(*) AS n, sum(w) AS total_weight, sum(w * y) / sum(w) AS ybar,
         min(y) AS ymin, max(y) AS ymax, max(abs(y - p)) AS maxerr
  FROM scored
),
sums AS (
  SELECT sum(s.w * (s.y - s.p) * (s.y - s.p)) AS sse, sum(s.w * (s.y - t.ybar) * (s.y - t.ybar)) AS sst
  FROM scored s, stats t
)
SELECT n, total_weight,
       CASE WHEN ymin = ymax THEN (CASE WHEN maxerr = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END AS r2
FROM stats, sums
"""

# One weighted tree without resampling: a node splits on the indicator that
# maximises S1^2/W1 + S0^2/W0 (S claims, W exposure on each side), if that
# beats the node's S^2/W; ties go to the lowest position.
_TREE_ROWS = f"""
{_VOCABULARY},
rows AS (SELECT IDpol, CAST(ClaimNb AS DOUBLE) AS s, Exposure AS w FROM train),
tot AS (SELECT sum(s) AS S, sum(w) AS W, count(*) AS N FROM rows),
rcand AS (
  SELECT e.position, sum(r.s) AS S1, sum(r.w) AS W1, count(*) AS N1
  FROM enc e JOIN rows r USING (IDpol)
  GROUP BY e.position
),
rscored AS (
  SELECT c.position, c.S1, c.W1, t.S - c.S1 AS S0, t.W - c.W1 AS W0,
         c.S1 * c.S1 / c.W1 + (t.S - c.S1) * (t.S - c.S1) / (t.W - c.W1) AS score, t.S * t.S / t.W AS parent
  FROM rcand c, tot t
  WHERE c.N1 > 0 AND t.N - c.N1 > 0
),
rbestval AS (SELECT max(score) AS m FROM rscored),
root_split AS (
  SELECT s.*
  FROM rscored s, rbestval b
  WHERE s.position = (
    SELECT min(x.position) FROM rscored x WHERE x.score >= b.m - {_TOL} * abs(b.m)
  ) AND b.m > s.parent + {_TOL} * abs(s.parent)
)"""

WEIGHTED_STUMP_SQL = f"""
WITH {_TREE_ROWS}
SELECT v.position AS split_position, v.feature AS split_feature, v.level AS split_level,
       b.W1 AS exposure_one, b.W0 AS exposure_zero, b.S1 / b.W1 AS rate_one, b.S0 / b.W0 AS rate_zero
FROM root_split b JOIN vocab v ON v.position = b.position
UNION ALL
SELECT CAST(NULL AS INTEGER), NULL, NULL, NULL, t.W, NULL, t.S / t.W
FROM tot t
WHERE NOT EXISTS (SELECT 1 FROM root_split)
"""

WEIGHTED_TREE_DEPTH2_SQL = f"""
WITH {_TREE_ROWS},
node1 AS (
  SELECT r.IDpol, r.s, r.w,
         CASE WHEN (SELECT count(*) FROM root_split) = 0 THEN ''
              WHEN e.IDpol IS NOT NULL THEN 'R' ELSE 'L' END AS node
  FROM rows r
  LEFT JOIN (SELECT e.IDpol FROM enc e JOIN root_split rs ON e.position = rs.position) e USING (IDpol)
),
ntot AS (SELECT node, sum(s) AS S, sum(w) AS W, count(*) AS N FROM node1 GROUP BY node),
ncand AS (
  SELECT n.node, e.position, sum(n.s) AS S1, sum(n.w) AS W1, count(*) AS N1
  FROM node1 n JOIN enc e USING (IDpol)
  WHERE n.node <> ''
  GROUP BY n.node, e.position
),
nscored AS (
  SELECT c.node, c.position,
         c.S1 * c.S1 / c.W1 + (t.S - c.S1) * (t.S - c.S1) / (t.W - c.W1) AS score, t.S * t.S / t.W AS parent
  FROM ncand c JOIN ntot t USING (node)
  WHERE c.N1 > 0 AND t.N - c.N1 > 0
),
nbestval AS (SELECT node, max(score) AS m FROM nscored GROUP BY node),
nbest AS (
  SELECT s.node, min(s.position) AS position
  FROM nscored s JOIN nbestval b USING (node)
  WHERE s.score >= b.m - {_TOL} * abs(b.m) AND b.m > s.parent + {_TOL} * abs(s.parent)
  GROUP BY s.node
),
leaf AS (
  SELECT n.IDpol, n.s, n.w,
         n.node || CASE WHEN nb.position IS NULL THEN '' WHEN e.IDpol IS NOT NULL THEN 'R' ELSE 'L' END AS leaf
  FROM node1 n
  LEFT JOIN nbest nb USING (node)
  LEFT JOIN enc e ON e.IDpol = n.IDpol AND e.position = nb.position
)
SELECT IDpol, leaf, sum(s) OVER (PARTITION BY leaf) / sum(w) OVER (PARTITION BY leaf) AS prediction
FROM leaf
"""

DETERMINISTIC_CV_DEPTH_GRID_SQL = f"""
WITH {_VOCABULARY},
ks AS (SELECT DISTINCT fold AS k FROM folds),
all_rows AS (
  SELECT ks.k, f.IDpol, f.fold, CAST(f.ClaimNb AS DOUBLE) AS s, f.Exposure AS w, f.ClaimNb / f.Exposure AS y
  FROM folds f CROSS JOIN ks
),
ttot AS (SELECT k, sum(s) AS S, sum(w) AS W, count(*) AS N FROM all_rows WHERE fold <> k GROUP BY k),
rcand AS (
  SELECT a.k, e.position, sum(a.s) AS S1, sum(a.w) AS W1, count(*) AS N1
  FROM all_rows a JOIN enc e USING (IDpol)
  WHERE a.fold <> a.k
  GROUP BY a.k, e.position
),
rscored AS (
  SELECT c.k, c.position,
         c.S1 * c.S1 / c.W1 + (t.S - c.S1) * (t.S - c.S1) / (t.W - c.W1) AS score, t.S * t.S / t.W AS parent
  FROM rcand c JOIN ttot t USING (k)
  WHERE c.N1 > 0 AND t.N - c.N1 > 0
),
rbestval AS (SELECT k, max(score) AS m FROM rscored GROUP BY k),
rbest AS (
  SELECT s.k, min(s.position) AS position
  FROM rscored s JOIN rbestval b USING (k)
  WHERE s.score >= b.m - {_TOL} * abs(b.m) AND b.m > s.parent + {_TOL} * abs(s.parent)
  GROUP BY s.k
),
node1 AS (
  SELECT a.*, CASE WHEN rb.position IS NULL THEN '' WHEN e.IDpol IS NOT NULL THEN 'R' ELSE 'L' END AS node
  FROM all_rows a
  LEFT JOIN rbest rb USING (k)
  LEFT JOIN enc e ON e.IDpol = a.IDpol AND e.position = rb.position
),
ntot AS (SELECT k, node, sum(s) AS S, sum(w) AS W, count(*) AS N FROM node1 WHERE fold <> k GROUP BY k, node),
ncand AS (
  SELECT n.k, n.node, e.position, sum(n.s) AS S1, sum(n.w) AS W1, count(*) AS N1
  FROM node1 n JOIN enc e USING (IDpol)
  WHERE n.fold <> n.k AND n.node <> ''
  GROUP BY n.k, n.node, e.position
),
nscored AS (
  SELECT c.k, c.node, c.position,
         c.S1 * c.S1 / c.W1 + (t.S - c.S1) * (t.S - c.S1) / (t.W - c.W1) AS score, t.S * t.S / t.W AS parent
  FROM ncand c JOIN ntot t USING (k, node)
  WHERE c.N1 > 0 AND t.N - c.N1 > 0
),
nbestval AS (SELECT k, node, max(score) AS m FROM nscored GROUP BY k, node),
nbest AS (
  SELECT s.k, s.node, min(s.position) AS position
  FROM nscored s JOIN nbestval b USING (k, node)
  WHERE s.score >= b.m - {_TOL} * abs(b.m) AND b.m > s.parent + {_TOL} * abs(s.parent)
  GROUP BY s.k, s.node
),
leaf AS (
  SELECT n.*, n.node || CASE WHEN nb.position IS NULL THEN '' WHEN e.IDpol IS NOT NULL THEN 'R' ELSE 'L' END AS leaf2
  FROM node1 n
  LEFT JOIN nbest nb USING (k, node)
  LEFT JOIN enc e ON e.IDpol = n.IDpol AND e.position = nb.position
),
pred1 AS (SELECT k, node, sum(s) / sum(w) AS p FROM leaf WHERE fold <> k GROUP BY k, node),
pred2 AS (SELECT k, leaf2, sum(s) / sum(w) AS p FROM leaf WHERE fold <> k GROUP BY k, leaf2),
val AS (
  SELECT 1 AS max_depth, l.k AS fold, l.y, p1.p FROM leaf l JOIN pred1 p1 USING (k, node) WHERE l.fold = l.k
  UNION ALL
  SELECT 2 AS max_depth, l.k AS fold, l.y, p2.p FROM leaf l JOIN pred2 p2 USING (k, leaf2) WHERE l.fold = l.k
),
stats AS (
  SELECT max_depth, fold, avg(y) AS ybar, min(y) AS ymin, max(y) AS ymax, max(abs(y - p)) AS maxerr,
         sum((y - p) * (y - p)) AS sse
  FROM val GROUP BY max_depth, fold
),
sst AS (
  SELECT v.max_depth, v.fold, sum((v.y - s.ybar) * (v.y - s.ybar)) AS sst
  FROM val v JOIN stats s USING (max_depth, fold)
  GROUP BY v.max_depth, v.fold
),
r2 AS (
  SELECT max_depth, fold,
         CASE WHEN ymin = ymax THEN (CASE WHEN maxerr = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END AS r2
  FROM stats JOIN sst USING (max_depth, fold)
),
means AS (SELECT max_depth, avg(r2) AS mean_r2 FROM r2 GROUP BY max_depth),
best AS (SELECT max_depth FROM means ORDER BY mean_r2 DESC, max_depth ASC LIMIT 1)
SELECT CAST(r.max_depth AS INTEGER) AS max_depth, CAST(r.fold AS INTEGER) AS fold, r.r2, m.mean_r2,
       r.max_depth = (SELECT max_depth FROM best) AS is_best
FROM r2 r JOIN means m USING (max_depth)
"""
