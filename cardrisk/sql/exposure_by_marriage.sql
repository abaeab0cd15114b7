-- Accounts and total credit limit per marital status.
SELECT marriage_label, COUNT(*) AS customers, SUM(limit_bal) AS total_limit
FROM credit
GROUP BY marriage_label
