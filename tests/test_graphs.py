"""Retweet-graph measures against their plain-Python statements."""

from __future__ import annotations

import duckdb
import pytest

import brute
import graph_brute as gb
from sample_tables import data_dir
from chirpcorpus.operators import graph as G

# A made-up graph with self-loops, repeated links, a node seen only in a
# self-loop, a chain, a star and a dense clique.
ODD_EDGES = [
    ("a", "b"), ("a", "b"), ("b", "a"), ("b", "c"), ("c", "c"),
    ("z", "z"),
    ("x", "y"), ("y", "w"), ("w", "v"),
    ("h", "s1"), ("h", "s2"), ("h", "s3"), ("s1", "h"),
    ("k1", "k2"), ("k1", "k3"), ("k1", "k4"), ("k2", "k3"), ("k2", "k4"), ("k3", "k4"),
    ("k4", "k1"), ("k4", "a"),
]


def _edges_df(spark, edges):
    return spark.createDataFrame(edges, "user_id string, retweeted_user_id string")


def _sf_edges(root):
    con = duckdb.connect()
    cur = con.execute(f"select * from '{root}/deliveries.parquet'")
    names = [d[0] for d in cur.description]
    rows = [dict(zip(names, r)) for r in cur.fetchall()]
    cur = con.execute(f"select * from '{root}/word_lines.parquet'")
    names = [d[0] for d in cur.description]
    words = [dict(zip(names, r)) for r in cur.fetchall()]
    return [(e["user_id"], e["retweeted_user_id"]) for e in brute.Ingest(rows, words).edges().values()]


@pytest.fixture(scope="module")
def sf_case():
    root = data_dir("sf0.001")
    return root, _sf_edges(root)


def _close(got: dict, want: dict, tol=1e-9):
    assert set(got) == set(want)
    for k, v in want.items():
        g = got[k]
        if isinstance(v, tuple):
            assert all(abs(x - y) < tol for x, y in zip(g, v)), (k, g, v)
        else:
            assert abs(g - v) < tol, (k, g, v)


def test_components_odd(spark):
    got = {r[0]: r[1] for r in G.connected_components(_edges_df(spark, ODD_EDGES)).collect()}
    assert got == gb.components(ODD_EDGES)
    assert got["z"] == "z"


def test_two_hop_reach_with_salted_hubs(spark):
    # Every middle user of the made-up graph treated as a hub, plus one that
    # is absent, so both the salted and the plain path of the join are used.
    got = {
        r[0]: (r[1], r[2])
        for r in G.two_hop_reach(_edges_df(spark, ODD_EDGES), hubs=["h", "k4", "b", "nobody"]).collect()
    }
    assert got == gb.two_hop_reach(ODD_EDGES)


def test_two_hop_reach_deals_tasks_by_paths(spark, capsys):
    # Made-up hub: 120 links make 3,600 paths, far more than one task may follow.
    links = [("hub", f"a{i}") for i in range(60)] + [(f"c{i}", "hub") for i in range(60)]
    found = G.two_hop_reach(_edges_df(spark, links), paths_per_task=100)
    found.explain()
    assert ", 36), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == gb.two_hop_reach(links)


def test_two_hop_reach_counts_in_more_tasks_than_it_follows(spark, capsys):
    # Made-up hub with 3,600 paths, whose ends one task would otherwise hold by the hundred.
    links = [("hub", f"a{i}") for i in range(60)] + [(f"c{i}", "hub") for i in range(60)]
    G.two_hop_reach(_edges_df(spark, links), paths_per_task=100).explain()
    assert ", 288), REPARTITION_BY_NUM" in capsys.readouterr().out
