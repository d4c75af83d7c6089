"""Per-file checks and the verdict (state and message) of each upload.

All checks run set-wise over every pending file at once.  Each file is one
row carrying its parsed records, so every check is an array expression over
that row: no shuffle and no join back to the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaflow.functions.fields import is_numeric
from vendaflow.schemas import (MESSAGE_COLUMN_COUNT, MESSAGE_EMPTY, MESSAGE_LOAD_ERROR,
                               MESSAGE_MISSING_PREFIX, MESSAGE_MISSING_SUFFIX, MESSAGE_OK,
                               MESSAGE_SAVE_ERROR, REQUIRED_HEADERS, STATE_OK)
from vendaflow.sources.uploads import field, pin

# Columns without which a file cannot be read for loading (state 113), and the
# three whose absence is reported by name (state 112).
LOAD_COLUMNS = ["Company Code", "Employee", "Product Category", "Product", "Client",
                "Client City", "Sale Date Time", "Product Cost", "Amount", "Total"]
NAMED_COLUMNS = ["Order Number", "Discount Amount", "Form of payment"]
NUMERIC_COLUMNS = ["Total", "Amount", "Product Cost"]
MIN_COLUMNS = 13


def _missing(names: list[str]) -> Column:
    """Names from ``names`` equal to no header cell, in the order given."""
    listed = ", ".join(f"'{n}'" for n in names)
    return F.expr(f"filter(array({listed}), n -> NOT array_contains(header, n))")


def _bad_number(value: str) -> str:
    return f"({value} IS NOT NULL AND NOT {is_numeric(value)})"


def n_bad_numbers() -> Column:
    """Present but non-numeric values of Total, Amount and Product Cost."""
    per_record = " + ".join(f"CASE WHEN {_bad_number(field('r', h))} THEN 1 ELSE 0 END"
                            for h in NUMERIC_COLUMNS)
    return F.expr(f"aggregate(records, CAST(0 AS BIGINT), (acc, r) -> acc + {per_record})")


def has_unsaveable_record() -> Column:
    """Some record's Order Number is blank or not numeric, or its Discount
    Amount is present but not numeric: such a file cannot be saved (state 114)."""
    order = field("r", "Order Number")
    return F.expr(f"exists(records, r -> NOT {is_numeric(order)} "
                  f"OR {_bad_number(field('r', 'Discount Amount'))})")


def missing_columns_message(missing: Column) -> Column:
    """'As colunas [ A, B] não foram encontradas no arquivo.'"""
    names = F.array_join(F.transform(missing, lambda n: F.concat(F.lit(" "), n)), ",")
    return F.concat(F.lit(MESSAGE_MISSING_PREFIX), names, F.lit(MESSAGE_MISSING_SUFFIX))


def with_checks(files: DataFrame) -> DataFrame:
    """Add n_bad, missing (all 13), the two missing subsets and save_error."""
    return pin(
        files,
        n_bad=F.coalesce(n_bad_numbers(), F.lit(0)),
        missing=_missing(REQUIRED_HEADERS),
        _missing_load=_missing(LOAD_COLUMNS),
        _missing_named=_missing(NAMED_COLUMNS),
        save_error=F.coalesce(has_unsaveable_record(), F.lit(False)))


def with_verdict(checked: DataFrame) -> DataFrame:
    """Add state and message: the first failing rule wins.

    109 unreadable (no text, invalid UTF-8, a record longer than the header)
        or zero bytes;
    113 a column the loader needs is missing, or a measure is not numeric;
    110 fewer than 12 header columns;
    111 no data records;
    112 Order Number, Discount Amount or Form of payment missing (named);
    114 an order number or discount that cannot be saved;
    1   success.  Bad dates never change the state.
    """
    state = (F.when(~F.col("readable") | (F.col("n_bytes") == 0), F.lit(109))
             .when((F.size("_missing_load") > 0) | (F.col("n_bad") > 0), F.lit(113))
             .when(F.col("n_columns") < MIN_COLUMNS - 1, F.lit(110))
             .when(F.col("n_records") == 0, F.lit(111))
             .when(F.size("_missing_named") > 0, F.lit(112))
             .when(F.col("save_error"), F.lit(114))
             .otherwise(F.lit(STATE_OK)))
    state_col = F.col("state")
    message = (F.when(state_col == 109, F.lit(MESSAGE_LOAD_ERROR))
               .when(state_col == 113, F.lit(MESSAGE_LOAD_ERROR))
               .when(state_col == 110, F.lit(MESSAGE_COLUMN_COUNT))
               .when(state_col == 111, F.lit(MESSAGE_EMPTY))
               .when(state_col == 112, missing_columns_message(F.col("_missing_named")))
               .when(state_col == 114, F.lit(MESSAGE_SAVE_ERROR))
               .otherwise(F.lit(MESSAGE_OK)))
    with_state = pin(checked, state=state)
    return with_state.withColumn("message", message.alias("message"))


def judge_files(files: DataFrame) -> DataFrame:
    """Parsed files with all checks and their verdict."""
    return with_verdict(with_checks(files))


# Check reports, each one row per readable file.

def check_numeric_columns(judged: DataFrame) -> DataFrame:
    return judged.where("readable").select("file_id", F.col("n_bad").cast("bigint"))


def check_column_count(judged: DataFrame) -> DataFrame:
    return judged.where("readable").select(
        "file_id", "n_columns", (F.col("n_columns") >= MIN_COLUMNS).alias("ok"))


def check_not_empty(judged: DataFrame) -> DataFrame:
    return judged.where("readable").select(
        "file_id", "n_records", (F.col("n_records") > 0).alias("ok"))


def check_required_columns(judged: DataFrame) -> DataFrame:
    return judged.where("readable").select("file_id", "missing")


def missing_columns_report(judged: DataFrame) -> DataFrame:
    return (judged.where(F.col("readable") & (F.size("missing") > 0))
            .select("file_id", missing_columns_message(F.col("missing")).alias("message")))


def upload_verdicts(judged: DataFrame) -> DataFrame:
    return judged.select("file_id", "ExCompanyId", "state", "message")
