WITH {live}
SELECT user_id, specificity, priority, kpi_dt, country, age_group, gender, coeff_1m_to_3m, buyers FROM winners
