SELECT request_id, timezone('UTC', requested_at)::DATE AS today, lower(period) AS name,
       start_date IS NOT NULL OR name IS NULL OR name = 'max' AS dated,
       CASE WHEN dated THEN coalesce(start_date, DATE '1900-01-01')
            WHEN name = 'ytd' THEN date_trunc('year', today)::DATE
            WHEN name IN ('1d', '5d') THEN today - name[:-2]::INT + 1
            WHEN name IN ('1mo', '3mo', '6mo') THEN (today - to_months(name[:-3]::INT))::DATE + 1
            WHEN name IN ('1y', '2y', '5y', '10y') THEN (today - to_years(name[:-2]::INT))::DATE + 1
       END AS first_day,
       CASE WHEN dated AND end_date IS NOT NULL THEN end_date - 1 ELSE today END AS last_day
FROM download_requests
