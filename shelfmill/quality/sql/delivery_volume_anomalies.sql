WITH delivered AS (
    SELECT table_name, load_date, count(*) AS row_count,
           load_date - lag(load_date) OVER (
               PARTITION BY table_name, dayofweek(load_date) ORDER BY load_date) AS pause
    FROM fact_arrivals
    GROUP BY table_name, load_date
), nights AS (
    SELECT table_name,
           unnest(generate_series(
               min(load_date), (SELECT max(load_date) FROM delivered), INTERVAL 1 DAY))::DATE
               AS load_date
    FROM delivered
    GROUP BY table_name
), history AS (
    SELECT night.*, earlier.row_count, earlier.pause
    FROM nights night
    JOIN delivered earlier
        ON earlier.table_name = night.table_name AND earlier.load_date < night.load_date
       AND dayofweek(earlier.load_date) = dayofweek(night.load_date)
    QUALIFY row_number() OVER (
        PARTITION BY night.table_name, night.load_date ORDER BY earlier.load_date DESC) <= 8
), habits AS (
    SELECT table_name, load_date, median(row_count) AS usual_count, median(pause) = 7 AS is_due
    FROM history
    GROUP BY ALL
    HAVING count(*) >= 4
), compared AS (
    SELECT *, abs(row_count - usual_count) > 5 * greatest(
        sqrt(usual_count + 1),
        avg(abs(row_count - usual_count)) OVER (
            PARTITION BY table_name ORDER BY load_date
            RANGE BETWEEN INTERVAL 56 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)) AS stands_out
    FROM habits LEFT JOIN delivered USING (table_name, load_date)
)
SELECT table_name, load_date, coalesce(row_count, 0) AS row_count, usual_count,
       CASE WHEN compared.row_count IS NULL AND is_due THEN 'missing'
            WHEN stands_out AND 2 * compared.row_count < usual_count THEN 'low'
            WHEN stands_out AND compared.row_count > 2 * usual_count THEN 'high' END AS finding
FROM compared
WHERE finding IS NOT NULL
