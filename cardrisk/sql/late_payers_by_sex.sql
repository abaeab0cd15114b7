-- Accounts, and those late in at least one month, per sex.
SELECT sex_label, COUNT(*) AS customers, COUNT(CASE WHEN n_months_delayed >= 1 THEN 1 END) AS late_customers
FROM credit
GROUP BY sex_label
