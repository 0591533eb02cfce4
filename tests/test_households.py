"""Households against a brute-force union-find."""

from __future__ import annotations

import datetime as dt

from ledgerflow.operators.cleaning import clean
from ledgerflow.operators.households import households
from ledgerflow.sources.raw import read_raw


def brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for cid, *_ in rows:
        parent.setdefault(cid, cid)
    by_value = {}
    for cid, name, dob, email in rows:
        if email is not None:
            by_value.setdefault(("e", email), []).append(cid)
        if name is not None and dob is not None:
            by_value.setdefault(("p", name, dob), []).append(cid)
    for ids in by_value.values():
        for other in ids[1:]:
            union(ids[0], other)
    comps = {}
    for cid in parent:
        comps.setdefault(find(cid), set()).add(cid)
    return {cid: (min(comps[find(cid)]), len(comps[find(cid)])) for cid in parent}


def run(spark, rows):
    df = spark.createDataFrame(rows, "customerid long, fullname string, dob date, email string")
    return {r.customerid: (r.household_id, r.household_size) for r in households(df).collect()}


def test_chains_repeated_keys_and_loners(spark):
    d = dt.date(1990, 1, 1)
    rows = [
        (5, "Ann", d, "a@x.test"), (3, "Bob", None, "a@x.test"),      # 5-3 by e-mail
        (3, "Bob", d, "b@x.test"), (9, "Bob", d, None),                # 3-9 by name and birth date
        (7, None, None, None), (8, "Ann", None, "c@x.test"),           # alone; name without date
        (2, "Cy", d, "c@x.test"), (4, "Cy", d, None), (4, "Cy", d, None),
    ]
    assert run(spark, rows) == brute_force(rows)


def test_sample_customers_match_brute_force(spark, sample_dir):
    cleaned = clean(read_raw(spark, sample_dir, "customers"), "customers")
    rows = [(r.customerid, r.fullname, r.dob, r.email)
            for r in cleaned.select("customerid", "fullname", "dob", "email").collect()]
    got = {r.customerid: (r.household_id, r.household_size) for r in households(cleaned).collect()}
    assert got == brute_force(rows)


def test_long_chain_is_one_household(spark):
    # made up for the test: each customer shares an e-mail or a name and birth date with the next
    ids = [(i * 7919) % 10007 for i in range(300)]
    d = dt.date(1980, 1, 1)
    rows = []
    for i, cid in enumerate(ids):
        rows.append((cid, f"n{i // 2}", d, f"m{(i + 1) // 2}@x.test"))
    got = run(spark, rows)
    assert set(got.values()) == {(min(ids), 300)}
