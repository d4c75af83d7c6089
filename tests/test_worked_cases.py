"""Small cases with results worked out by hand: exact arithmetic, wall-clock
times, cluster starts, ERP joins, writes of large partitions and the stream.

All rows are made up for the tests."""

from __future__ import annotations

import base64
import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from vendaflow.functions.numeric import mean_half_up
from vendaflow.operators.metrics import monthly_metrics
from vendaflow.operators.rfm import client_recency
from vendaflow.schemas import REQUIRED_HEADERS
from vendaflow.sinks.csv_export import upload_text_columns


def test_average_is_rounded_from_the_exact_quotient(spark):
    rows = [("10000.00", 2_000_001), ("10000.00", 2_000_000), ("-0.05", 10), ("0.05", 10), ("1.00", 3)]
    df = spark.createDataFrame([(D(t), n) for t, n in rows], "t decimal(18,2), n long")
    got = [r[0] for r in df.select(mean_half_up(F.col("t"), F.col("n"))).collect()]
    assert got == [D("0.00"), D("0.01"), D("-0.01"), D("0.01"), D("0.33")]


def test_wall_clock_times_ignore_daylight_saving(spark):
    times = [("a", dt.datetime(2018, 11, 4, 0, 30)), ("b", dt.datetime(2018, 11, 5, 0, 40))]
    sales = spark.createDataFrame([(1, c, t, D("1.00")) for c, t in times],
                                  "ExCompanyId int, Client string, SaleDateTime timestamp_ntz, Total decimal(18,2)")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert {r.Client: r.Recency for r in client_recency(sales).collect()} == {"a": 1, "b": 0}
        texts = [r.SaleDateTime for r in upload_text_columns(sales).collect()]
        assert texts == ["2018-11-04 00:30:00", "2018-11-05 00:40:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_required_headers_follow_the_upload_layout():
    assert REQUIRED_HEADERS[2:5] == ["Employee", "Product", "Product Category"]


def _erp_tables(spark):
    day = dt.datetime(2020, 1, 5, 10, 0)
    rows = {
        "items": ("ID_ITENSMOVPRODUTOS long, ID_FILIAL int, ID_DB int, ID_MOVPRODUTOS long, ID_PRODUTOS long, "
                  "ID_FUNCIONARIOS long, VLRCUSTO decimal(18,2), QTDE decimal(18,2), TOTAL decimal(18,2), "
                  "VLRDESCONTO decimal(18,2), STATUS int",
                  [(1, 1, 1, 10, 5, 7, D(1), D(2), D(6), None, 1), (2, 1, 1, 10, 6, 7, None, None, None, D(1), 1),
                   (3, 1, 1, 11, 5, 7, D(1), D(1), D(9), D(0), 1), (4, 2, 1, 11, 5, 7, D(1), D(3), D(8), D(0), 1),
                   (5, 1, 1, 10, 5, 7, D(1), D(1), D(1), D(0), 0)]),
        "orders": ("ID_MOVPRODUTOS long, ID_FILIAL int, ID_DB int, ID_COMPROVANTE long, ID_ENTIDADE long, "
                   "DATA timestamp_ntz, DTACONTA timestamp_ntz, FORMAPGTO int, SAIDAS_ENTRADAS int",
                   [(10, 1, 1, 100, 1, day, day, None, 0), (11, 1, 1, 101, 1, day, day, 3, 0),
                    (11, 2, 1, 101, 1, day, day, 3, 0)]),
        # Receipt 100 is there twice; 101 was returned in branch 1 only.
        "receipts": ("ID_COMPROVANTE long, ID_FILIAL int, ID_DB int", [(100, 1, 1), (100, 1, 1), (101, 1, 1), (101, 2, 1)]),
        "returns": ("ID_COMPROVANTE long, ID_FILIAL int, ID_DB int, DTADEVOLUCAO timestamp_ntz", [(101, 1, 1, day)]),
        "products": ("ID_PRODUTOS long, ID_FILIAL int, ID_GRUPOPRODUTOS long, NOMEPRODUTO string",
                     [(5, 1, 1, "Cup"), (6, 1, 1, None), (5, 2, 1, "Mug")]),
        "groups": ("ID_GRUPOPRODUTOS long, ID_FILIAL int, NOMEGRUPOPRODUTOS string", [(1, 1, None), (1, 2, "Home")]),
        "entities": ("ID_ENTIDADE long, ID_FILIAL int, ID_CIDADES long, NOMEENTIDADE string",
                     [(1, 1, 1, None), (1, 2, 1, "Ana")]),
        "cities": ("ID_CIDADES long, ID_FILIAL int, NOMECIDADE string", [(1, 1, None), (1, 2, "Recife")]),
        "employees": ("ID_FUNCIONARIOS long, ID_FILIAL int, NOMEFUNCIONARIO string", [(7, 1, None), (7, 2, "Rui")])}
    return {name: spark.createDataFrame(data, ddl) for name, (ddl, data) in rows.items()}


def _upload(state):
    header = ";".join(REQUIRED_HEADERS)
    line = "1;5;Rui;Cup;Home;Ana;Recife;2024-01-02 10:00:00;1,00;0,00;1,00;2,00;1"
    return (77, 1001, base64.b64encode(f"{header}\n{line}\n".encode()).decode(), "f.csv",
            dt.datetime(2024, 1, 3), state, None, None)
