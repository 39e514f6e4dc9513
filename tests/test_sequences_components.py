"""Skew-safe ordered scans and connected components against brute force."""

from __future__ import annotations

import random

import pytest

from policyflow.operators.components import connected_components, linked_components

from policyflow import jobs
from policyflow.operators.cleaning import CLEAN_FEED_LINEAGE_SQL
from policyflow.plans import history
from policyflow.plans.history import INSURED_ADDRESS_HISTORY_SQL
from tests.compare import assert_same, duck
from tests.conftest import data_dir


@pytest.mark.parametrize("rows_per_bucket", [7, 100, 1_000_000])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_address_history_matches_sql_for_any_bucket_size(spark, scale, rows_per_bucket):
    root = data_dir(scale)
    df = history.versions(jobs.cleaned(spark, root), history.ADDRESS_COLUMNS, rows_per_bucket)
    assert_same(df, root, INSURED_ADDRESS_HISTORY_SQL)


def test_address_history_small_cases(spark):
    rows = [
        ("P1", 1, "a"), ("P1", 2, "a"), ("P1", 3, None), ("P1", 4, None), ("P1", 5, "a"),
        ("P2", 10, None), ("P2", 11, "b"), ("P3", 20, "c"),
    ]
    df = spark.createDataFrame(rows, "policy_number string, feed_seq long, insured_address string")
    got = sorted(tuple(r) for r in history.versions(df, history.ADDRESS_COLUMNS, rows_per_bucket=2).collect())
    assert got == [
        ("P1", 1, "a", 1, 3, False), ("P1", 2, None, 3, 5, False), ("P1", 3, "a", 5, None, True),
        ("P2", 1, None, 10, 11, False), ("P2", 2, "b", 11, None, True), ("P3", 1, "c", 20, None, True),
    ]


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def _lines(root, columns):
    return duck(root).execute(f"SELECT feed_seq, {columns} FROM ({CLEAN_FEED_LINEAGE_SQL})").fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_insured_resolution_matches_union_find(spark, scale):
    root = data_dir(scale)
    uf = UnionFind()
    first_by_key = {}
    seqs = []
    for seq, iid, name, dob, postal in _lines(root, "insured_id, insured_name, dob, insured_postal_code"):
        seqs.append(seq)
        uf.find(seq)
        keys = []
        if iid is not None:
            keys.append(("id", iid))
        if name is not None and dob is not None and postal is not None:
            keys.append(("p", name.strip(" ").lower(), dob.strip(" "), postal.strip(" ")))
        for k in keys:
            if k in first_by_key:
                uf.union(first_by_key[k], seq)
            else:
                first_by_key[k] = seq
    want = {s: uf.find(s) for s in seqs}
    got = {r.feed_seq: r.person_id for r in jobs.insured_entity_resolution(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_agent_resolution_matches_union_find(spark, scale):
    root = data_dir(scale)
    uf = UnionFind()
    first_by_key = {}
    rows = [r for r in _lines(root, "agent_id, agent_email") if r[1] is not None or r[2] is not None]
    for seq, aid, email in rows:
        uf.find(seq)
        keys = [("id", aid)] if aid is not None else []
        if email is not None:
            keys.append(("e", email.strip(" ").lower()))
        for k in keys:
            if k in first_by_key:
                uf.union(first_by_key[k], seq)
            else:
                first_by_key[k] = seq
    groups = {}
    for seq, aid, email in rows:
        g = groups.setdefault(uf.find(seq), [set(), set(), 0])
        if aid is not None:
            g[0].add(aid)
        if email is not None:
            g[1].add(email.strip(" ").lower())
        g[2] += 1
    want = {k: (sorted(v[0]), sorted(v[1]), v[2]) for k, v in groups.items()}
    got = {r.agent_group: (list(r.agent_ids), list(r.emails), r.lines) for r in jobs.agent_entity_resolution(spark, root).collect()}
    assert got == want


def test_a_long_chain_is_one_component(spark):
    """Three hundred links in a row, shuffled ids, need no limit on rounds."""
    order = random.Random(5).sample(range(1000, 2000), 300)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(7, 7), (None, 3), (5, 4)], "a long, b long")
    got = dict(linked_components(links, "a", "b").collect())
    assert got == {n: min(order) for n in order if n > min(order)} | {5: 4}


def test_null_groups_connect_nothing(spark):
    rows = [(1, None), (2, None), (3, "x"), (4, "x"), (4, "x")]
    got = dict(connected_components(spark.createDataFrame(rows, "node long, group string")).collect())
    assert got == {1: 1, 2: 2, 3: 3, 4: 3}
    assert linked_components(spark.createDataFrame([], "a long, b long")).count() == 0
