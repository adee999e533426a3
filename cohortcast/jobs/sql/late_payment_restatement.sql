WITH {delivery},
old_fit AS (WITH {fitting} SELECT * FROM fits),
new_fit AS (WITH payments AS (FROM all_payments), {fitting} SELECT * FROM fits)
SELECT kpi_dt, country, age_group, gender,
    old_fit.coeff_1m_to_3m AS old_coeff, new_fit.coeff_1m_to_3m AS new_coeff,
    old_fit.buyers AS old_buyers, new_fit.buyers AS new_buyers
FROM old_fit FULL JOIN new_fit USING (kpi_dt, country, age_group, gender)
WHERE kpi_dt BETWEEN '2025-11-01' AND '2026-06-01'
    AND (old_coeff IS DISTINCT FROM new_coeff OR old_buyers IS DISTINCT FROM new_buyers)
