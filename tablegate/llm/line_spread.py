"""Removes boilerplate lines: lines that stand on many different sites.

Short lines may stand on many sites by chance, so they must also stand in many different texts.  HyperLogLog sketches of
the sites, and of the texts, are merged for each line.  Where the estimate is too near the threshold to decide, the
line's distinct sites or texts are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.texts import row_key, staged

# log2 of the registers; the estimate's standard error is 1.04 / sqrt(4096), under 2 per cent.
SKETCH_SIZE = 12
# Estimates within this share of the threshold, about six standard errors, are counted anew.
NEAR = 0.1
# ASCII white space, which does not count at the ends of a line.
SPACES = " \t\r\v\f"


def spread_lines(lines: DataFrame, min_sites: int, site: str = "site") -> DataFrame:
    """``line``: the hashes of ``lines`` that stand on at least ``min_sites`` distinct values of the column ``site``."""
    sketches = lines.groupBy("line").agg(F.hll_sketch_agg(site, F.lit(SKETCH_SIZE)).alias("sites"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sites)
    estimates = staged(sketches.select("line", F.hll_sketch_estimate("sites").alias("sites")).where(F.col("sites") >= min_sites * (1 - NEAR)), "line-sites")
    certain = estimates.where(F.col("sites") > min_sites * (1 + NEAR)).select("line")
    near = estimates.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line")
    pairs = lines.join(near, "line", "left_semi").select("line", site).distinct()
    return certain.union(pairs.groupBy("line").count().where(F.col("count") >= min_sites).select("line"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 8, min_chars: int = 20, most_of_text: float = 0.5, min_texts: int = 40) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``n_removed_lines``; every row and other column stays.

    A line counts without the white space around it.  Lines of under ``min_chars`` characters need a letter, and
    ``min_texts`` different texts beside the sites.  Texts differ here if their longest other lines do, so that near copies
    of one text count once.  Lines in so many texts go whatever part of a text they make up.  If other lines on many sites
    make up more than ``most_of_text`` of a text, the text itself is a copy that many sites carry; they stay, for the
    removal of duplicate documents to judge.  NULL sites count as one site.  NULL texts become empty.  Repeated rows are treated alike.  A column ``n_removed_lines`` of the input is replaced.
    """
    columns = [c for c in docs.columns if c != "n_removed_lines"]
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("doc"), row_key("doc_id", "text", site).alias("row"))
    bare = F.transform(F.split("text", "\n"), lambda x: F.trim(x, F.lit(SPACES)))
    found = F.transform(bare, lambda x: F.struct(F.length(x).alias("size"), F.xxhash64(x).alias("line"), x.rlike(r"\p{L}").alias("letters")))
    each = docs.select(row_key("doc_id", "text", site).alias("row"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), found.alias("found"))
    each = each.withColumn("longest", F.array_max("found"))
    each = each.withColumn("next", F.array_max(F.filter("found", lambda x: x["line"] != F.col("longest.line"))))
    each = each.select("row", "site", F.col("longest.line").alias("longest"), F.col("next.line").alias("next"), F.posexplode("found").alias("at", "found")).select("*", "found.*")
    other = F.when(F.col("line") != F.col("longest"), F.col("longest")).otherwise(F.col("next"))
    lines = staged(each.where((F.col("size") >= min_chars) | F.col("letters")).select("row", "site", "at", "size", "line", other.alias("other")), "lines")
    spread = staged(lines.join(spread_lines(lines, min_sites), "line"), "spread-lines")
    common = spread_lines(spread.where("other IS NOT NULL"), min_texts, "other").withColumn("common", F.lit(True))
    spread = spread.join(common, "line", "left").select("row", "at", "size", F.coalesce("common", F.lit(False)).alias("common"))
    places = spread.where((F.col("size") >= min_chars) | F.col("common")).groupBy("row").agg(F.collect_set(F.struct("at", "size", "common")).alias("places"))
    copied = F.aggregate(F.filter("places", lambda p: ~p["common"]), F.lit(0).cast("long"), lambda s, p: s + p["size"])
    places = places.select("row", "places", copied.alias("copied"))

    joined = keyed.join(places, "row", "left")
    boiler = F.filter("places", lambda p: p["common"] | (F.col("copied") <= most_of_text * F.length("doc.text")))
    joined = joined.select("doc", F.coalesce(F.transform(boiler, lambda p: p["at"]), F.array().cast("array<int>")).alias("at"))
    left = F.array_join(F.filter(F.split("doc.text", "\n"), lambda line, at: ~F.array_contains(F.col("at"), at)), "\n")
    text = F.when(F.size("at") > 0, left).otherwise(F.col("doc.text"))
    out = [text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in columns]
    return joined.select(*out, F.size("at").cast("long").alias("n_removed_lines"))
