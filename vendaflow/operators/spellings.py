"""Clients that were entered under several spellings.

Case, accents and spacing are folded away first.  What is left may differ by one
typing error: a letter too many, another letter, or two letters swapped.  Names are not
compared pair by pair.  Each is written once for every place where such an error can
be, with the place left open; names that are then the same belong together."""

from __future__ import annotations

import unicodedata

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vendaflow.operators.components import connected_components
from vendaflow.operators.rfm import CLIENT_KEY
from vendaflow.schemas import TENANT
from vendaflow.session import materialize

MIN_CHARS = 8           # of names that may hold a typing error
FREQUENT = 1000         # a name is frequent with more than this fraction of all lines
_MARKS, _SPACES = regex.compile(r"\p{M}+"), regex.compile(r"\p{White_Space}+")


def fold_name(name: str) -> str:
    """``name`` in lower case, without accents, with single spaces and none at the ends."""
    return _SPACES.sub(" ", _MARKS.sub("", unicodedata.normalize("NFD", name.lower()))).strip(" ")


@F.pandas_udf(StringType())
def _folded(names: pd.Series) -> pd.Series:
    return names.map(fold_name)


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat_ws(" ", F.col(TENANT).cast("string"), *parts), 256))


def typing_errors(keys: DataFrame) -> DataFrame:
    """Links ``a, b`` between the ids of names (``id, ExCompanyId, key``) one error apart.

    Names that share a form differ in one letter at one place, so a form has no more of
    them than there are letters and places."""
    size, at = F.length("key"), F.col("at")
    before, rest = F.substring("key", F.lit(1), at - 1), F.substring("key", at + 1, size)
    here, following = F.substring("key", at, F.lit(1)), F.substring("key", at + 1, F.lit(1))
    letter, pair = here.rlike(r"^\p{L}$"), following.rlike(r"^\p{L}$") & (here != following)
    place = at.cast("string")
    form = lambda wanted, leads, *parts: F.struct(F.when(wanted, _digest(*parts)).alias("form"), F.lit(leads).alias("leads"))
    long_names = keys.where(size >= MIN_CHARS)
    forms = (long_names.withColumn("at", F.explode(F.sequence(F.lit(1), size)))
             .select("id", F.inline(F.array(
                 form(letter, True, F.lit("other"), place, F.concat(before, rest)),
                 form(letter & pair, True, F.lit("swapped"), place, F.concat(
                     before, F.least(here, following), F.greatest(here, following), F.substring("key", at + 2, size))),
                 # Names with a letter more are linked with the name that lacks it, not with one another.
                 form(letter & (size > MIN_CHARS), False, F.lit("added"), F.concat(before, rest)))))
             .where("form is not null")
             .unionByName(long_names.select("id", _digest(F.lit("added"), F.col("key")).alias("form"), F.lit(True).alias("leads"))))
    return (forms.groupBy("form").agg(F.min(F.when(F.col("leads"), F.col("id"))).alias("b"), F.collect_set("id").alias("ids"))
            .where("b is not null and size(ids) > 1").select(F.explode("ids").alias("a"), "b").where("a <> b"))


def client_names(sales: DataFrame) -> DataFrame:
    """Every client name of a tenant with ``n_lines``, the client's ``main_name`` and
    ``n_names``, the number of names that the client has.

    The main name is the one with most lines, then the smallest.  Names that are blank
    stand for themselves; null names are left out."""
    names = sales.where(F.col("Client").isNotNull()).groupBy(*CLIENT_KEY).agg(F.count(F.lit(1)).alias("n_lines"))
    names = materialize(names.withColumn("key", _folded("Client")).withColumn("id", _digest(F.col("key"))))
    roots = connected_components(typing_errors(names.where("key <> ''").select("id", TENANT, "key").distinct()))
    named = (names.join(roots, "id", "left")
             .withColumn("person", F.when(F.col("key") != "", F.coalesce("root", "id"))
                         .otherwise(_digest(F.lit("blank"), F.hex("Client")))))
    main = named.groupBy("person").agg(
        F.min(F.struct(-F.col("n_lines"), "Client"))["Client"].alias("main_name"), F.count(F.lit(1)).alias("n_names"))
    return named.join(main, "person").select(*CLIENT_KEY, "n_lines", "main_name", "n_names")


def with_main_names(sales: DataFrame, names: DataFrame) -> DataFrame:
    """``sales`` with each client under its main name; ``names`` as from ``client_names``.

    Lines of frequent names stay where they are: there are fewer than a thousand such
    names, which are sent to all tasks.  Other lines meet their names."""
    total = names.agg(F.sum("n_lines")).first()[0] or 0
    frequent = F.broadcast(names.where(F.col("n_lines") * FREQUENT > total).select(*CLIENT_KEY, "main_name"))
    other = names.where((F.col("n_lines") * FREQUENT <= total) & (F.col("n_names") > 1)).select(*CLIENT_KEY, "main_name")
    named = sales.where(F.col("Client").isNotNull())
    parts = [named.join(frequent, CLIENT_KEY), named.join(frequent, CLIENT_KEY, "left_anti").join(other, CLIENT_KEY, "left")]
    columns = [F.coalesce("main_name", "Client").alias("Client") if c == "Client" else c for c in sales.columns]
    return parts[0].select(columns).unionByName(parts[1].select(columns)).unionByName(sales.where(F.col("Client").isNull()))
