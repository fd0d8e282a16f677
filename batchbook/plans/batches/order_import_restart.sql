-- However the import is cut into runs, it leaves the orders that one uninterrupted run would.
SELECT name, origin_process, sync_status, is_updated, n_items, n_history FROM {{order_import}}
