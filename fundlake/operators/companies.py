"""One reference record for each company that any landed table names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.text import pystrip
from fundlake.sources.archives import archive_year

ACTIVE_STATUS = "ATIVO"
RECORD = "legal_name string, trade_name string, sector string, status string"


def _filled(column: str) -> Column:
    text = pystrip(F.col(column))
    return F.when(text != "", text)


def company_master(registry_rows: DataFrame, listing_rows: DataFrame, statement_lines: DataFrame, capital_rows: DataFrame,
                   members: DataFrame, companies: DataFrame) -> DataFrame:
    """Names, sector, status, tickers and filing years of every company id, and the tables that hold it.

    The names come from one registry row: the last active registration, or the last of all where none is active. The tables
    are reduced to one row for each company before they meet, so a company with very many lines costs no more than others.
    """
    # One row for each landed archive member: safe to broadcast.
    years = F.broadcast(members.where(F.col("archive").startswith("dfp_")).select("source_file", archive_year(F.col("archive")).alias("year")).distinct())
    record = F.struct(*[_filled(c).alias(name) for c, name in
                        (("denom_social", "legal_name"), ("denom_comerc", "trade_name"), ("setor_ativ", "sector"), ("sit", "status"))])
    active = F.coalesce(F.upper(pystrip(F.col("sit"))) == ACTIVE_STATUS, F.lit(False))
    no_record, no_year = F.lit(None).cast(f"struct<{RECORD.replace(' string', ': string')}>"), F.lit(None).cast("int")

    def held(name: str, rows: DataFrame, company: str, record: Column = no_record, first: Column = no_year, last: Column = no_year) -> DataFrame:
        found = rows.withColumn("cnpj", _filled(company)).where(F.col("cnpj").isNotNull()).groupBy("cnpj")
        return found.agg(F.lit(name).alias("source"), record.alias("record"), first.alias("first_year"), last.alias("last_year"))

    parts = [
        held("registry_rows", registry_rows, "cnpj_cia", record=F.max_by(record, F.struct(active, F.col("row_no")))),
        held("listing_rows", listing_rows, "cnpj_companhia"),
        held("statement_lines", statement_lines.select("source_file", "cnpj_cia").join(years, "source_file", "left"), "cnpj_cia",
             first=F.min("year"), last=F.max("year")),
        held("capital_rows", capital_rows, "cnpj_cia"),
    ]
    tickers = companies.groupBy("cnpj").agg(F.sort_array(F.collect_set("ticker")).alias("tickers"))
    return (
        reduce(DataFrame.unionByName, parts).groupBy("cnpj")
        .agg(F.max("record").alias("r"), F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"),
             F.sort_array(F.collect_set("source")).alias("sources"))
        .join(tickers, "cnpj", "left")
        .select("cnpj", "r.*", F.coalesce("tickers", F.array().cast("array<string>")).alias("tickers"), "first_year", "last_year", "sources")
    )
