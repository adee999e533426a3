WITH unrefunded AS (FROM payments ANTI JOIN (FROM payments WHERE status = 'refunded') USING (payment_id)),
gross AS (WITH {fitting} SELECT * FROM june_fit),
net AS (WITH payments AS (FROM unrefunded), {fitting} SELECT * FROM june_fit)
SELECT country, age_group, gender, gross.coeff_1m_to_3m AS gross_coeff, gross.buyers AS gross_buyers,
    net.coeff_1m_to_3m AS net_coeff, net.buyers AS net_buyers
FROM gross FULL JOIN net USING (country, age_group, gender)
