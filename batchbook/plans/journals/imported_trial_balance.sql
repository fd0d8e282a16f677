WITH posted AS (
    SELECT e.company, fiscal_year, account, batch_id, is_opening,
        coalesce(debit, 0)::DECIMAL(28, 6) AS d, coalesce(credit, 0) AS c
    FROM {{journal_entry_headers}} e JOIN journal_lines USING (batch_id)
)
SELECT company, fiscal_year, account, count(DISTINCT batch_id) AS n_vouchers, count(*) AS n_lines,
    sum(d)::DECIMAL(28, 6) AS debit, sum(c)::DECIMAL(28, 6) AS credit,
    sum(d - c)::DECIMAL(28, 6) AS net,
    sum(if(is_opening = 'Yes', d - c, 0))::DECIMAL(28, 6) AS opening_net
FROM posted
GROUP BY ALL
