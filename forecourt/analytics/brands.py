"""Brand reports: name normalization, price premiums and market concentration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import month_start
from forecourt.functions.numbers import readable_id, magnitude_bucket
from forecourt.functions.text import label
from forecourt.models.prices import diesel_prices
from forecourt.models.staging import filter_valid_station_ids
from forecourt.models.stations import get_latest_place_ids, distinct_station_records
from forecourt.operators.dedupe import first_per_key
from forecourt.operators.skew import salted_join
from forecourt.sources.scratch import materialize

# A few independent stations may share a name by chance.
MIN_CHAIN_STATIONS = 5

# Accented capitals and their unaccented equivalents; station names use both.
_ACCENTED_CHARS = "ÁÀÂÄÉÈÊËÍÌÎÏÓÒÔÖÚÙÛÜÇÑ"
_UNACCENTED_CHARS = "AAAAEEEEIIIIOOOOUUUUCN"
# Generic station and company terms (without dots or accents) that do not identify a brand.
_BRAND_PREFIXES = (
    "ES",
    "E S",
    "EESS",
    "ESTACION DE SERVICIO",
    "AREA DE SERVICIO",
    "GASOLINERA",
)
_BRAND_SUFFIXES = (
    "SA",
    "S A",
    "SAU",
    "SL",
    "S L",
    "SLU",
    "SLL",
    "CB",
    "24H",
    "24 H",
    "24 HORAS",
)


def brand_key(station_name: Column) -> Column:
    """Normalize an upper-case station name to a key shared by its spelling variants.

    Accents, punctuation, a quoted nickname, legal forms, ``24H`` and words for 'filling station'
    are stripped. Falls back to the original name if the result is empty.
    """
    unquoted = F.regexp_replace(station_name, r'(?<=\S)\s+["“«(][^"”»)]*["”»)]', "")
    unaccented = F.translate(unquoted, _ACCENTED_CHARS + ".", _UNACCENTED_CHARS)
    words = F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))
    prefixes = "|".join(_BRAND_PREFIXES)
    suffixes = "|".join(_BRAND_SUFFIXES)
    stripped = F.regexp_replace(
        words, rf"^(?:{prefixes}) |(?: (?:{suffixes})\b)++$", ""
    )
    return F.coalesce(F.nullif(stripped, F.lit("")), station_name)


def canonical_brands(
    raw: DataFrame, min_chain_stations: int = MIN_CHAIN_STATIONS
) -> DataFrame:
    """Map each raw station ``name`` to its canonical ``brand``.

    Names with the same :func:`brand_key` are one brand. A brand with at least
    ``min_chain_stations`` stations is a chain, regardless of the total station count, and rare
    names that only append words to a chain's name are merged into it. The canonical name is the
    most common spelling. There is no fuzzy matching: independents often differ by one letter.
    """
    station_names = materialize(
        filter_valid_station_ids(distinct_station_records(raw, ["name"]))
        .withColumn("sign", label("name"))
        .select("station_id", "name", "sign", brand_key(F.col("sign")).alias("key"))
        .distinct()
    ).filter(F.isnotnull("sign"))
    station_count = F.count_distinct("station_id")
    brand_keys = materialize(_resolve_brand_keys(station_names, min_chain_stations))
    station_names = materialize(
        salted_join(station_names, brand_keys, "key", spread_by="station_id")
    )
    name_counts = station_names.groupBy("brand_key", "key", "sign").agg(
        station_count.alias("n_stations")
    )
    order = [
        F.col("key") != F.col("brand_key"),
        F.desc("n_stations"),
        F.length("sign"),
        "sign",
    ]
    brand_names = first_per_key(name_counts, ["brand_key"], order).select(
        "brand_key", F.col("sign").alias("brand")
    )
    brand_sizes = station_names.groupBy("brand_key").agg(
        station_count.alias("n_brand_stations")
    )
    spellings = station_names.groupBy("name", "brand_key", "is_chain").agg(
        F.count("*").alias("n_stations")
    )
    enriched = salted_join(
        spellings,
        brand_names.join(brand_sizes, "brand_key"),
        "brand_key",
        spread_by="name",
    )
    return enriched.select(
        "name", "brand", "is_chain", "n_stations", "n_brand_stations"
    )


def _resolve_brand_keys(station_names: DataFrame, min_chain_stations: int) -> DataFrame:
    """Map each ``key`` to ``is_chain`` and a ``brand_key``: its longest chain prefix, or itself."""
    key_counts = materialize(
        station_names.groupBy("key").agg(
            F.count_distinct("station_id").alias("n_stations")
        )
    )
    chains = key_counts.filter(F.col("n_stations") >= min_chain_stations).select(
        "key", "key"
    )
    words = F.split("key", " ")
    prefixes = F.transform(
        words, lambda _, index: F.array_join(F.slice(words, 1, index + 1), " ")
    )
    key_prefixes = key_counts.select("key", F.explode(prefixes).alias("start"))
    matched = salted_join(
        key_prefixes, chains.toDF("start", "chain"), "start", "key", how="left"
    )
    longest_chain = matched.groupBy("key").agg(F.max("chain").alias("chain"))
    return longest_chain.select(
        "key",
        F.coalesce("chain", "key").alias("brand_key"),
        F.isnotnull("chain").alias("is_chain"),
    )


def price_premium(raw: DataFrame) -> DataFrame:
    """Compute each brand's monthly mean diesel price ratio to the province's other stations."""
    prices = materialize(
        diesel_prices(raw, brand=F.min(label("name")))
        .withColumn("price", F.col("price").cast("double"))
        .join(get_latest_place_ids(raw, "province_id").dropna(), "station_id")
    ).withColumn("class", magnitude_bucket("price"))
    market_window = Window.partitionBy("province_id", "date")
    lower_window = market_window.orderBy("class").rowsBetween(
        Window.unboundedPreceding, -1
    )
    upper_window = market_window.orderBy("class").rowsBetween(
        1, Window.unboundedFollowing
    )
    other_buckets_total = F.zeroifnull(
        F.sum("total").over(lower_window)
    ) + F.zeroifnull(F.sum("total").over(upper_window))
    bucket_stats = (
        prices.groupBy("province_id", "date", "class")
        .agg(F.count("*").alias("count"), F.sum("price").alias("total"))
        .withColumns(
            {
                "n_others": F.sum("count").over(market_window) - 1,
                "elsewhere": other_buckets_total,
            }
        )
        .filter(F.col("n_others") > 0)
    )
    leave_one_out_mean = (F.col("total") - F.col("price") + F.col("elsewhere")) / F.col(
        "n_others"
    )
    return (
        prices.join(bucket_stats, ["province_id", "date", "class"])
        .groupBy(month_start().alias("month"), "brand")
        .agg(
            F.count("*").alias("n_prices"),
            F.count_distinct("station_id").alias("n_stations"),
            F.avg(F.col("price") / leave_one_out_mean).alias("mean_ratio"),
        )
    )


def municipality_concentration(raw: DataFrame) -> DataFrame:
    """Compute the brand Herfindahl index (HHI) and the top brand per month and municipality."""
    monthly = raw.withColumn("month", month_start())
    candidates = (
        filter_valid_station_ids(
            distinct_station_records(monthly, ["month", "municipality_id", "name"])
        )
        .withColumns(
            {"municipality_id": readable_id("municipality_id"), "brand": label("name")}
        )
        .withColumn("is_usable", F.isnotnull("municipality_id") & F.isnotnull("brand"))
    )
    order = [F.desc("is_usable"), F.desc("date"), "municipality_id", "brand"]
    stations = first_per_key(candidates, ["station_id", "month"], order).filter(
        "is_usable"
    )
    brand_size = F.col("count")
    total_stations = F.sum("count")
    return (
        stations.groupBy("month", "municipality_id", "brand")
        .count()
        .groupBy("month", "municipality_id")
        .agg(
            total_stations.alias("n_stations"),
            F.count("*").alias("n_brands"),
            (F.sum(F.pow(brand_size, 2)) / F.pow(total_stations, 2)).alias("hhi"),
            F.min_by("brand", F.struct(-brand_size, "brand")).alias("top_brand"),
            (F.max(brand_size) / total_stations).alias("top_share"),
        )
    )
