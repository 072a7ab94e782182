"""The daily price fact and the compact derived models that reports build on.

Loads are append-only, so the raw table can have many rows per station and day, with no indication
of which is the latest. Each model deduplicates by value alone, which makes it independent of row
order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.numbers import measure, readable_id, strict_id
from forecourt.models.staging import filter_valid_station_ids, cast_measures
from forecourt.operators.daysets import (
    keep_min_per_day,
    pack_days,
    pack_min_per_day,
    split_into_runs,
    unpack_days,
)
from forecourt.operators.dedupe import first_per_key, ascending_nulls_last
from forecourt.operators.layout import (
    count_rows,
    repartition_by_keys,
    split_skewed_rows,
    estimate_partitions,
)
from forecourt.operators.ranks import with_global_row_number
from forecourt.schemas import FUELS, MEASURES, added_measures

DIESEL = "diesel_a"
PETROL = "gasoline_95e5"
PLAUSIBLE_DIESEL_RANGE = (0.5, 3.0)
FUEL_SERIES_KEYS = ("station_id", "fuel")

PriceFilter = Callable[[Column], Column]


def is_positive(price: Column) -> Column:
    """Check that a price is positive. Zero and negative values are placeholders or typos."""
    return price > 0


def is_plausible_diesel(price: Column) -> Column:
    """Range-check a diesel price, which keeps misplaced decimal commas out of least-squares fits."""
    return price.between(*PLAUSIBLE_DIESEL_RANGE)


def price_fact(
    raw: DataFrame, *, by_month: bool = False, by_station: bool = False
) -> DataFrame:
    """Deduplicate by date and raw station id, keeping the row with the lowest measures, nulls last.

    This is the grain of ``price_id``, whose short source values make a cheaper shuffle key.
    Measures added to the raw table by schema evolution follow the 16 standard ones.

    ``by_month`` partitions the same rows for writing: each task holds a bounded part of one month.
    ``by_station`` partitions them for joins and windows: whole stations, in tasks of bounded size.
    """
    keys = ["station_id", "date"]
    measures = [*MEASURES, *added_measures(raw.schema)]
    if by_month:
        return _build_fact_by_month(raw, measures)
    if by_station:
        return _build_fact_by_station(raw, measures)
    typed = raw.select(*keys, *cast_measures(measures))
    fact = first_per_key(typed, keys, ascending_nulls_last(measures))
    return fact.select("date", strict_id("station_id").alias("station_id"), *measures)


def _build_fact_by_month(raw: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Cast, rank and shuffle prices as day sets, unpacking them only in the writing task."""
    # Alias the measures, since an added measure's name could collide with a day set column.
    value_cols = [f"value_{i}" for i in range(len(measures))]
    df = raw.select("date", "station_id", *measures).toDF(
        "date", "station_id", *value_cols
    )

    def cast_columns(sets: DataFrame) -> DataFrame:
        id_cols = {
            "station_id": strict_id("station_id"),
            "sent_id": F.col("station_id"),
        }
        return _parse_measures(sets, value_cols).withColumns(id_cols)

    # Ranking by the integer id first leaves the rows almost in storage order.
    keys = ["station_id", "sent_id"]
    daily = unpack_days(
        pack_min_per_day(
            _concat_measures(df, value_cols),
            cast_columns,
            keys,
            value_cols,
            by_month=True,
        )
    )
    return daily.select("date", "station_id", *value_cols).toDF(
        "date", "station_id", *measures
    )


def _build_fact_by_station(raw: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Repartition by station before casting, as typed rows are too wide to sort a whole split."""
    id_cols = {"station_id": strict_id("station_id"), "sent_id": F.col("station_id")}
    df = _concat_measures(raw, measures).withColumns(id_cols)
    counts = count_rows(df, "station_id")
    if None in counts.months:
        # Day sets cannot represent null dates.
        return price_fact(raw)
    n_partitions = estimate_partitions(df, counts=counts)
    non_skewed, skewed = split_skewed_rows(
        df, n_partitions, "station_id", counts=counts
    )

    # Alias the measures, since an added measure's name could collide with a day set column.
    value_cols = [f"value_{i}" for i in range(len(measures))]
    keys = ["station_id", "date", "sent_id"]
    order = ascending_nulls_last(value_cols)
    # Pack into day sets so that prices repeated over several days are parsed only once.
    sets = pack_days(
        repartition_by_keys(non_skewed, n_partitions, "station_id"), [*id_cols, "texts"]
    )
    fact = first_per_key(unpack_days(_parse_measures(sets, value_cols)), keys, order)
    if skewed is not None:
        # Spread skewed rows evenly; each task emits only its lowest row per station and day.
        deduped = first_per_key(
            _parse_measures(skewed.repartition(n_partitions), value_cols), keys, order
        )
        fact = fact.unionByName(
            repartition_by_keys(deduped, n_partitions, "station_id")
        )
    return fact.select("date", "station_id", *value_cols).toDF(
        "date", "station_id", *measures
    )


def _concat_measures(raw: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Concatenate the measures into one ``texts`` column, much cheaper to shuffle and group by."""
    # A value containing the delimiter is unparseable, and remains so after the replacement.
    measures_sql = ", ".join(
        f"coalesce(replace({name}, ';', '?'), '')" for name in measures
    )
    return raw.select(
        "date", "station_id", F.expr(f"concat_ws(';', {measures_sql}) AS texts")
    )


def _parse_measures(sets: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Replace ``texts`` from :func:`_concat_measures` with one decimal column per measure."""
    other_cols = [name for name in sets.columns if name != "texts"]
    measure_exprs = [
        f"nullif(texts[{i}], '') AS {name}" for i, name in enumerate(measures)
    ]
    extracted = sets.withColumn("texts", F.split("texts", ";")).selectExpr(
        *other_cols, *measure_exprs
    )
    return extracted.select(*other_cols, *cast_measures(measures))


def distinct_price_vectors(fact: DataFrame) -> DataFrame:
    """Return each station's distinct price vectors with the date each first appeared.

    A vector that recurs after a change is listed once. ``history.price_runs`` keeps recurrences.
    """
    return fact.groupBy("station_id", *MEASURES).agg(F.min("date").alias("date"))


def island_group_ids(fact: DataFrame) -> DataFrame:
    """Assign gaps-and-islands group ids to the fact rows.

    ``global_no`` numbers all rows by date, station and measures, nulls first. ``vector_no`` numbers
    the rows within each station and price vector, and ``grp`` is their difference.
    """
    station_window = Window.partitionBy("station_id")
    row_number = F.row_number().over(station_window.orderBy("prices", "date"))
    vector_rank = F.rank().over(station_window.orderBy("prices"))
    # The fact has about one row per station and day. Both windows share one sort per station, and
    # the row number replaces the 16 measures in the global sort. Unlike a struct, an array reserves
    # no space for fuels that are not sold.
    ranked = (
        fact.select("station_id", "date", F.array(*MEASURES).alias("prices"))
        .withColumn("place", row_number)
        .withColumn("vector_no", (F.col("place") - vector_rank + 1).cast("bigint"))
        .drop("prices")
    )
    return with_global_row_number(
        ranked, ["date", "station_id", "place"], "global_no"
    ).select(
        "global_no",
        "date",
        "station_id",
        "vector_no",
        (F.col("global_no") - F.col("vector_no")).alias("grp"),
    )


def build_raw_price_sets(raw: DataFrame) -> DataFrame:
    """Build day sets of typed measures for each valid station id. The sets may overlap."""
    packed = pack_days(raw, ["station_id", *MEASURES])
    return filter_valid_station_ids(packed).select(
        "station_id", "month", "days", *cast_measures()
    )


def deduplicate_price_sets(raw_sets: DataFrame, n_partitions: int = 1) -> DataFrame:
    """Deduplicate :func:`build_raw_price_sets` by station and day, keeping the lowest measures."""
    return keep_min_per_day(raw_sets, ["station_id"], MEASURES, n_partitions)


def price_sets(raw: DataFrame) -> DataFrame:
    """Return :func:`build_station_days` as day sets, which store repeated prices once per month."""
    df = _concat_measures(raw, MEASURES).withColumn(
        "station_id", readable_id("station_id")
    )
    # Drop invalid ids last so that the row count does not also have to parse them in a filter.
    return pack_min_per_day(df, _parse_measures, ["station_id"], MEASURES).filter(
        F.isnotnull("station_id")
    )


def build_station_days(raw: DataFrame) -> DataFrame:
    """Build a variant of the fact with exactly one row per date and valid integer station id."""
    return unpack_days(deduplicate_price_sets(build_raw_price_sets(raw)))


def unpivot_fuels(df: DataFrame) -> DataFrame:
    """Unpivot the fuel columns into ``fuel`` and ``price``, dropping null prices."""
    id_cols = [name for name in df.columns if name not in MEASURES]
    return df.unpivot(id_cols, list(FUELS), "fuel", "price").filter(
        F.isnotnull("price")
    )


def lowest_prices(
    raw: DataFrame,
    fuels: Sequence[str],
    counts: PriceFilter = is_positive,
    **extra_aggs: Column,
) -> DataFrame:
    """Return each fuel's minimum passing ``counts``, plus extra aggregates, by station and date."""
    return (
        filter_valid_station_ids(raw)
        .withColumns(dict(zip(fuels, cast_measures(fuels), strict=True)))
        .groupBy("station_id", "date")
        .agg(
            *(
                F.min(F.when(counts(F.col(fuel)), F.col(fuel))).alias(fuel)
                for fuel in fuels
            ),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )


def fuel_prices(raw: DataFrame) -> DataFrame:
    """Return the lowest positive ``price`` per ``date``, ``station_id`` and ``fuel``."""
    return unpivot_fuels(lowest_prices(raw, FUELS))


def fuel_sets(raw: DataFrame) -> DataFrame:
    """Return :func:`fuel_prices` as day sets, which store a repeated price about once per month."""
    price = F.col("price")

    def parse_fuel_prices(sets: DataFrame) -> DataFrame:
        # Unlike unpivot, explode preserves the partitioning information in Spark's plan.
        entries = F.explode(
            F.map_from_arrays(F.lit(list(FUELS)), F.split("texts", ";"))
        )
        exploded = (
            sets.select("*", entries.alias("fuel", "price"))
            .drop("texts")
            .filter(price != "")
        )
        parsed = exploded.withColumn("price", measure("price"))
        return parsed.withColumn("price", F.when(is_positive(price), price))

    df = _concat_measures(raw, FUELS).withColumn(
        "station_id", readable_id("station_id")
    )
    min_prices = pack_min_per_day(
        df, parse_fuel_prices, FUEL_SERIES_KEYS, ["price"]
    ).filter(F.isnotnull("station_id"))
    # Nulls never outrank a price, so drop them last to avoid parsing again in a filter.
    return min_prices.filter(price.isNotNull())


def fuel_price_segments(raw: DataFrame) -> DataFrame:
    """Return :func:`fuel_prices` as day sets, one per run of unchanged price within a month."""
    return split_into_runs(fuel_sets(raw), FUEL_SERIES_KEYS)


def diesel_prices(
    raw: DataFrame, counts: PriceFilter = is_positive, **extra_aggs: Column
) -> DataFrame:
    """Return the lowest road diesel ``price`` per ``station_id`` and ``date``, dropping nulls."""
    prices = lowest_prices(raw, [DIESEL], counts, **extra_aggs).withColumnRenamed(
        DIESEL, "price"
    )
    return prices.filter(F.isnotnull("price"))
