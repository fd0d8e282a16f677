"""Test connected components and hierarchy rollups on long chains, stars and cycles."""

import random
from collections import defaultdict

from batchbook.operators.components import connected_components
from batchbook.plans.ledger.balances import account_tree_rollup
from tests.support import assert_same_rows, connect_duckdb, run_statement, write_tables


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(1000, leaf) for leaf in range(1001, 1200)],
        *[(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)],
        *[(3000, 3000), (3001, None)],
    ]
    components = defaultdict(list)
    for node, label in connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect():
        components[label].append(node)
    expected = [range(300), range(1000, 1200), range(2000, 2003)]
    assert sorted(map(sorted, components.values())) == [
        list(nodes) for nodes in expected
    ]


def test_account_tree_rollup_handles_deep_branches_cycles_and_orphans(spark, tmp_path):
    parents = {f"deep {level}": f"deep {level - 1}" for level in range(40)}
    parents |= {f"ring {i}": f"ring {(i + 1) % 7}" for i in range(7)}
    parents |= {f"tail {level}": f"tail {level - 1}" for level in range(1, 11)}
    parents |= {
        "tail 0": "ring 3",
        "self": "self",
        "child": "self",
        "alone": "alone",
        "root": None,
    }
    accounts = [
        {"doctype": "Account", "name": name, "parent_account": parent}
        for name, parent in parents.items()
    ]
    ledger = [
        {"account": name, "debit": i, "credit": 1, "is_cancelled": i % 9 == 0}
        for i, name in enumerate([*parents, *parents, "unknown"])
    ]
    data_dir = write_tables(tmp_path, setup_records=accounts, ledger_entries=ledger)
    expected = run_statement(connect_duckdb(data_dir), "account_tree_rollup")
    assert_same_rows(account_tree_rollup(spark, data_dir), expected)
