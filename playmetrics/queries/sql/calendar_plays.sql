-- The plays dated in the calendar, with the attributes of their day.
SELECT *, date_trunc('month', listen_date)::DATE AS month_start
FROM plays JOIN calendar_days ON listen_date = time_key
