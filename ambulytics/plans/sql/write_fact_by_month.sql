-- continues: fact_by_month
-- Rows of the monthly partitioned fact (all, or those in the fixed range, or their daily metrics).
SELECT * FROM monthly
