"""Client spellings against a comparison of all pairs; the demand forecast against plain estimates."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vendaflow.operators.demand import demand_forecast, product_demand
from vendaflow.operators.spellings import client_names, fold_name, with_main_names
from vendaflow.sources.tables import read_table


def one_error(a, b):
    """Whether two folded names differ by one letter or by two swapped letters."""
    if min(len(a), len(b)) < 8:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(b) == len(a) + 1:
        return a[at:] == b[at + 1:] and any(a == b[:i] + b[i + 1:] and b[i].isalpha() for i in range(len(b)))
    if len(a) != len(b) or not (a[at].isalpha() and b[at].isalpha()):
        return False
    return a[at + 1:] == b[at + 1:] or (a[at:at + 2] == b[at:at + 2][::-1] and a[at + 1].isalpha() and a[at + 2:] == b[at + 2:])


def plain_names(rows):
    """``(tenant, name) -> (lines, main name, names)`` by comparing all pairs."""
    lines = Counter((r.ExCompanyId, r.Client) for r in rows if r.Client is not None)
    client = {n: {n} for n in lines}
    ordered = sorted(lines)
    for k, a in enumerate(ordered):
        for b in ordered[k + 1:]:
            x, y = fold_name(a[1]), fold_name(b[1])
            if a[0] == b[0] and x and y and client[a] is not client[b] and (x == y or one_error(x, y)):
                client[a] |= client[b]
                for n in client[b]:
                    client[n] = client[a]
    return {n: (lines[n], min(c, key=lambda m: (-lines[m], m[1]))[1], len(c)) for n, c in client.items()}


def invented_sales(spark):
    """Names made up for the test, with typing errors in chains."""
    rng = random.Random(5)
    names = [None, "", "  ", "́", "Ana", "ana", "Anna", "Loja 1234567", "Loja 1234568", "Loja 12345678", "maria silva", "mariasilva",
             "Maria-Silva", "MARIA  SILVA ", "Ação Comércio", "Acao Comercio", "acao comercoi", "abcdefg", "abcdefgh", "abcdefghi",
             "x" * 3000, "x" * 3001]
    for _ in range(25):
        name = "".join(rng.choice("abç é1") for _ in range(rng.choice([7, 8, 9, 12])))
        for _ in range(6):
            names.append(name)
            i = rng.randrange(len(name))
            name = rng.choice([name[:i] + name[i + 1:], name[:i] + rng.choice("abc1 ") + name[i:],
                               name[:i] + rng.choice("abc1 ") + name[i + 1:], name[:i] + name[i:i + 2][::-1] + name[i + 2:]]) or "a"
    rows = [(1 + i % 2 * (i % 5 == 0), n, i) for i, n in enumerate(names + rng.choices(names, k=100))]
    return spark.createDataFrame(rows, "ExCompanyId int, Client string, OrderNumber int")


@pytest.mark.parametrize("table", ["invented", "sf001", "odd"])
def test_spellings_equal_all_pairs(spark, request, table):
    sales = invented_sales(spark) if table == "invented" else read_table(spark, request.getfixturevalue(table), "sales_history")
    rows = sales.select("ExCompanyId", "Client").collect()
    expected = plain_names(rows)
    names = client_names(sales)
    assert {(r[0], r[1]): tuple(r[2:]) for r in names.collect()} == expected
    clean = with_main_names(sales, names)
    assert clean.columns == sales.columns
    assert Counter((r.ExCompanyId, r.Client) for r in clean.select("ExCompanyId", "Client").collect()) == Counter(
        (r.ExCompanyId, r.Client if r.Client is None else expected[r.ExCompanyId, r.Client][1]) for r in rows)


def test_no_sales_have_no_names(spark):
    sales = invented_sales(spark).limit(0)
    names = client_names(sales)
    assert names.count() == 0 and with_main_names(sales, names).count() == 0


def test_demand_beats_plain_estimates_and_ignores_later_lines(spark, sf01):
    sales = read_table(spark, sf01, "sales_history")
    rows = demand_forecast(sales).collect()
    dated = sales.where("SaleDateTime is not null")
    rates = {(r.ExCompanyId, r.Product): r.rate for r in product_demand(dated, 1).collect()}
    assert len(rows) == len(rates) > 10_000
    log = lambda quantity: math.log1p(max(float(quantity), 0))
    sold = [log(r.sold) for r in rows]
    error = lambda estimates: sum((log(e) - s) ** 2 for e, s in zip(estimates, sold, strict=True)) / len(sold)
    found = error([r.forecast for r in rows])
    assert found < error([rates[r.ExCompanyId, r.Product] for r in rows])
    assert found < error([math.expm1(sum(sold) / len(sold))] * len(sold))
    last = dated.groupBy("ExCompanyId").agg(F.max("SaleDateTime").alias("end"))
    changed = (sales.join(last, "ExCompanyId").withColumn("Amount", F.when(
        F.col("SaleDateTime") > F.col("end") - F.expr("INTERVAL 90 DAYS"), F.lit(77).cast("decimal(18,2)")).otherwise(F.col("Amount"))))
    again = {(r.ExCompanyId, r.Product): r.forecast for r in demand_forecast(changed).collect()}
    assert all(abs(again[r.ExCompanyId, r.Product] - r.forecast) < 1e-3 for r in rows)


def test_sold_quantities_equal_plain_sums(spark, odd):
    rows = [r for r in read_table(spark, odd, "sales_history").collect() if r.SaleDateTime]
    last = defaultdict(lambda: min(r.SaleDateTime for r in rows))
    for r in rows:
        last[r.ExCompanyId] = max(last[r.ExCompanyId], r.SaleDateTime)
    expected, known = Counter(), set()
    for r in rows:
        later = (last[r.ExCompanyId] - r.SaleDateTime).total_seconds() < 90 * 86400
        expected[r.ExCompanyId, r.Product] += (r.Amount or 0) * later
        known |= set() if later else {(r.ExCompanyId, r.Product)}
    found = demand_forecast(read_table(spark, odd, "sales_history")).collect()
    assert {(r.ExCompanyId, r.Product): r.sold for r in found} == {k: expected[k] for k in known}
    assert all(r.forecast is not None and r.forecast >= 0 for r in found)
