SELECT DISTINCT make_date(year, month, 1) AS month_start FROM calendar_days
