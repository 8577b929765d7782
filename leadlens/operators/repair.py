"""Repairing the log for reporting: known names in place of other spellings, and prices for missing revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.expressions import first_octets, normal_form
from leadlens.schema import LOG_COLUMNS


def listed_names(rows: DataFrame, column: str, listed: DataFrame, dashes: bool = False) -> DataFrame:
    """(``column``, name): each spelling in a column of ``rows`` that matches a name in the same column of ``listed``.

    Two texts match if they are equal in normal form; with ``dashes``, '-' counts as '_'. Of several names the least
    counts. Only the distinct spellings are compared.
    """
    key = F.translate(normal_form(column), "-" * dashes, "_" * dashes).alias("key")
    texts = lambda df: df.select(column).where(F.col(column).isNotNull()).distinct().select(column, key)
    names = texts(listed).groupBy("key").agg(F.min(column).alias("name"))
    return texts(rows).join(names, "key").select(column, "name")


def repair_log(received: DataFrame, countries: DataFrame, channels: DataFrame, prefixes: DataFrame, prices: DataFrame) -> DataFrame:
    """The rows with a valid time, repaired; ``repaired`` tells whether country, channel or revenue changed.

    ``received`` is the conformed log with what ``conform.received_log`` adds; ``countries`` and ``channels`` are its
    ``listed_names``. A country or channel that matches a listed name takes it, whatever its case, surrounding space
    or Unicode form. A missing country comes from the address's network, and a missing revenue is the listed price
    (0 if unlisted) of a converted row. Repairing repaired rows changes nothing.
    """
    networks = prefixes.select(F.col("prefix").alias("_prefix"), F.col("country").alias("_located"))
    rows = received.where("ts is not null").withColumn("_prefix", first_octets("ip_address"))
    rows = rows.join(countries.withColumnRenamed("name", "_country"), "country", "left")
    rows = rows.join(channels.withColumnRenamed("name", "_channel"), "marketing_source", "left")
    rows = rows.join(networks, "_prefix", "left").join(prices.select("request", "price"), "request", "left")
    price = F.coalesce(F.col("price") * F.col("converted_to_contract"), F.lit(0)).cast("bigint")
    repaired = {
        "country": F.coalesce("_country", "country", "_located"),
        "marketing_source": F.coalesce("_channel", "marketing_source"),
        "revenue": F.when(F.col("revenue_missing"), price).otherwise(F.col("revenue")),
    }
    renamed = [~value.eqNullSafe(F.col(name)) for name, value in repaired.items() if name != "revenue"]
    changed = renamed[0] | renamed[1] | F.col("revenue_missing")
    return rows.select(*(repaired.get(c, F.col(c)).alias(c) for c in LOG_COLUMNS), changed.alias("repaired"))
