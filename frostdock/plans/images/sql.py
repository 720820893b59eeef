"""Pallet image reports in plain DuckDB SQL."""

IMAGE_MATCH_SHARES = """
WITH kept AS (
    FROM image_tasks WHERE created_date BETWEEN DATE '2022-08-28' AND DATE '2022-10-01'
), by_type AS (
    SELECT image_id, created_date, analysis_pallet_type = 'WHITE' AS white,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY analysis_pallet_type = 'WHITE') AS pct
    FROM kept GROUP BY image_id, created_date, analysis_pallet_type
), by_verdict AS (
    SELECT image_id, created_date, case_count_accepted AS verdict,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY case_count_accepted) AS pct
    FROM kept GROUP BY image_id, created_date, case_count_accepted
)
SELECT plant_id, image_id, created_date,
       strftime(created_date, '%b') AS month, year(created_date)::INT AS year,
       by_type.pct * if(white, 1, 0) AS case_match_pct,
       by_type.pct * if(NOT white, 1, 0) AS case_mismatch_pct,
       by_verdict.pct * if(verdict = 1, 1, 0) AS case_count_match_pct,
       by_verdict.pct * if(verdict = 0, 1, 0) AS case_count_mismatch_pct,
       kept.* EXCLUDE (plant_id, image_id, created_date)
FROM kept
LEFT JOIN by_type USING (image_id, created_date)
LEFT JOIN by_verdict USING (image_id, created_date)
ORDER BY created_date
"""

IMAGE_ACCURACY_BY_CONFIDENCE = """
WITH banded AS (
    SELECT DISTINCT *,
           least(floor(10 * least(layers_confidence, cases_per_layer_confidence)), 9)::INT AS band,
           CASE case_count_accepted WHEN 1 THEN 100 WHEN 0 THEN 0 END AS acceptance
    FROM image_tasks
    WHERE layers_confidence BETWEEN 0 AND 1 AND cases_per_layer_confidence BETWEEN 0 AND 1
)
SELECT plant_id, band, count(*) AS analyses, count(acceptance) AS judged,
       avg(acceptance) AS accepted_pct,
       (
           SELECT avg(above.acceptance) FROM banded above
           WHERE above.plant_id IS NOT DISTINCT FROM own.plant_id AND above.band >= own.band
       ) AS accepted_pct_from_band,
       avg(abs(analysis_case_count - case_count)) AS mean_count_error
FROM banded own GROUP BY plant_id, band
"""

IMAGE_LAST_HANDLER = """
SELECT photo.*, task_id, trim(task.user_name, ' ') AS user_name, qualifier_type, lock_datetime,
       date_diff('minute', lock_datetime, created_date) AS minutes_since_lock
FROM (SELECT DISTINCT image_id, plant_id, lpn, created_date FROM image_tasks) photo
LEFT JOIN task_history task
  ON task.plant_id = photo.plant_id AND license = lpn AND lock_datetime <= created_date
QUALIFY row_number() OVER (
    PARTITION BY image_id, photo.plant_id, lpn, created_date
    ORDER BY lock_datetime DESC, task_id DESC NULLS LAST,
             trim(task.user_name, ' ') DESC NULLS LAST, qualifier_type DESC NULLS LAST
) = 1
"""
