"""Upload decoding, checks, verdicts, typed lines and quarantine, compared with
a plain-Python pass over the same files; plus hand-made edge cases."""

from __future__ import annotations

import base64

import pytest

from tests import brute
from vendaflow.operators import validation as V
from vendaflow.sources import uploads as U
from vendaflow.sources.tables import read_table


def _expected(spark, path):
    pending = U.pending_uploads(read_table(spark, path, "uploads")).collect()
    return {r.file_id: brute.process(r.file_id, r.ExCompanyId, r.payload) for r in pending}


def _upload_rows(spark, files):
    """Upload queue rows for (file_id, csv text or raw payload) pairs."""
    rows = []
    for file_id, content in files:
        if isinstance(content, bytes):
            payload = base64.b64encode(content).decode()
        elif content is None or content.startswith("b64:"):
            payload = None if content is None else content[4:]
        else:
            payload = base64.b64encode(content.encode("utf-8")).decode()
        rows.append((file_id, 7, payload, f"f{file_id}.csv", None, 0, None, None))
    return spark.createDataFrame(rows, "file_id bigint, ExCompanyId int, payload string, "
                                       "file_name string, uploaded_at timestamp_ntz, state int, "
                                       "message string, processed_date timestamp_ntz")


# A made-up upload file: the header and one line of invented sales.
HEADER = ("Company Code;Order Number;Employee;Product;Product Category;Client;Client City;"
          "Sale Date Time;Product Cost;Discount Amount;Amount;Total;Form of payment")
LINE = "1;101;Rui;Café;Mercearia;Fabio;Natal;2020-01-01 12:00:00;6,00;0,00;1,00;10,00;1"


def without(*names):
    """The golden header and line with the named columns removed from both."""
    heads = HEADER.split(";")
    keep = [i for i, h in enumerate(heads) if h not in names]
    values = LINE.split(";")
    return (";".join(heads[i] for i in keep) + "\n" + ";".join(values[i] for i in keep))


def test_message_names_the_missing_columns(spark):
    missing = spark.createDataFrame([(["Order Number", "Form of payment"],), (["Client"],)], "missing array<string>")
    assert [r[0] for r in missing.select(V.missing_columns_message(missing.missing)).collect()] == [
        "As colunas [ Order Number, Form of payment] não foram encontradas no arquivo.",
        "As colunas [ Client] não foram encontradas no arquivo."]
