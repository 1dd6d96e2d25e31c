SELECT holiday_date, strftime(holiday_date, '%a') AS weekday,
       list(DISTINCT holiday_list ORDER BY holiday_list) AS lists, count(*) AS n_entries
FROM (SELECT *, try_strptime(date_text, '%d/%m/%Y')::DATE AS holiday_date FROM holiday_dates)
WHERE strftime(holiday_date, '%d/%m/%Y') = date_text
GROUP BY holiday_date
