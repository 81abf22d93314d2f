"""Published snapshot documents read back as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RECORD = ("struct<preco: double, pl: double, pvp: double, dy: double, lpa: double, vpa: double, g: double, "
           "roe: double, liq_2m: double, nome: string, segmento: string>")
QUOTES_DOC_SCHEMA = f"struct<atualizado_em: string, acoes: map<string, {_RECORD}>, fiis: map<string, {_RECORD}>>"


def quotes_document_rows(docs: DataFrame) -> DataFrame:
    """(atualizado_em, kind, ticker, record fields...) from quotes documents in a text column `value`."""
    doc = F.from_json("value", QUOTES_DOC_SCHEMA)
    parsed = docs.select(doc.alias("d"))
    parts = []
    for kind in ("acoes", "fiis"):
        parts.append(parsed.select(F.col("d.atualizado_em").alias("atualizado_em"), F.lit(kind).alias("kind"),
                                   F.explode(f"d.{kind}").alias("ticker", "r")))
    return parts[0].unionByName(parts[1]).select("atualizado_em", "kind", "ticker", "r.*")


def snapshot_universe(docs: DataFrame) -> DataFrame:
    """Active stock tickers and names from a published quotes document; funds are excluded.

    A document that does not parse yields no rows; callers that must tell an
    unreadable snapshot from an empty one check `readable_snapshot` first.
    """
    return quotes_document_rows(docs).where(F.col("kind") == "acoes").select(
        "ticker", F.col("nome").alias("name"))


def readable_snapshot(docs: DataFrame) -> bool:
    """True when some document parses as a JSON object with an 'acoes' map."""
    doc = F.from_json("value", QUOTES_DOC_SCHEMA)
    return not docs.where(F.json_object_keys("value").isNotNull() & doc.getField("acoes").isNotNull()).isEmpty()
