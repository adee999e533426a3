WITH {live}
SELECT * FROM history WHERE kpi_dt IN (SELECT reg_month FROM batch)
