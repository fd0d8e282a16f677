WITH RECURSIVE accounts AS (
    SELECT name, parent_account FROM setup_records WHERE doctype = 'Account'
), subtrees AS (
    SELECT name AS top, name AS member FROM accounts
    UNION
    SELECT top, name FROM subtrees JOIN accounts ON parent_account = member
), rooted AS (
    SELECT name AS top, name AS root, 0::BIGINT AS depth FROM accounts
    WHERE parent_account IS NULL OR parent_account NOT IN (SELECT name FROM accounts)
    UNION ALL
    SELECT name, root, depth + 1 FROM rooted JOIN accounts ON parent_account = top
)
SELECT top AS account, root, depth, count(DISTINCT member) AS n_accounts,
    coalesce(sum(l.debit), 0)::DECIMAL(28, 6) AS debit,
    coalesce(sum(l.credit), 0)::DECIMAL(28, 6) AS credit
FROM subtrees
LEFT JOIN rooted USING (top)
LEFT JOIN ledger_entries l ON l.account = member AND NOT is_cancelled
GROUP BY ALL
