SELECT company, l.fiscal_year AS old_fiscal_year, due.fiscal_year AS new_fiscal_year,
    count(*) AS n_entries, count(DISTINCT voucher_no) AS n_vouchers,
    sum(debit)::DECIMAL(28, 6) AS debit, sum(credit)::DECIMAL(28, 6) AS credit
FROM ledger_entries l LEFT JOIN {{fiscal_year_of_day}} due USING (posting_date)
GROUP BY ALL
