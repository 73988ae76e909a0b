WITH counts AS (
    SELECT 'minute_bars' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM minute_bars
    UNION ALL BY NAME
    SELECT 'daily_bars' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM daily_bars
    UNION ALL BY NAME
    SELECT 'corporate_actions' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM corporate_actions
    UNION ALL BY NAME
    SELECT 'download_requests' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM download_requests
    UNION ALL BY NAME
    SELECT 'api_responses' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM api_responses
    UNION ALL BY NAME
    SELECT 'quote_pages' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM quote_pages
    UNION ALL BY NAME
    SELECT 'digit_images' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM digit_images
    UNION ALL BY NAME
    SELECT 'map_landmarks' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM map_landmarks
    UNION ALL BY NAME
    SELECT 'model_predictions' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM model_predictions
    UNION ALL BY NAME
    SELECT 'sampler_draws' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM sampler_draws
    UNION ALL BY NAME
    SELECT 'play_scripts' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM play_scripts
    UNION ALL BY NAME
    SELECT 'prompts' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM prompts
)
SELECT table_name, column_name, n_rows, n_rows - filled AS n_missing
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE filled)
