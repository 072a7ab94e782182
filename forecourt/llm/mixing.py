"""Mix sources to target weights by sampling fixed-size blocks of words.

Documents are assigned to shards by a seeded hash. A *cell* holds the documents of one (source,
shard) pair. They are concatenated in a seeded order, repeated once per allowed pass, and split into
blocks. Sainte-Lague apportionment allocates a whole number of blocks to each source, then a quota
to each of its shards. A cell fills its quota with complete passes plus a seeded sample of the next
pass's blocks, so no word is repeated until all of the cell's words have been used.

Only cell sizes are collected to the driver, and there are at most :data:`MAX_CELLS` cells. A cell
can be arbitrarily large because its running word count is computed in parallel across bands.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, cycle
from math import gcd
from random import Random

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from forecourt.llm.documents import KEY_TYPE, row_key, document_text
from forecourt.llm.tasks import collect_at_most
from forecourt.llm.words import WHITESPACE_SPLITTER
from forecourt.operators.dedupe import first_per_key
from forecourt.operators.layout import get_shuffle_partitions
from forecourt.operators.ranks import with_running_count
from forecourt.sources.scratch import ScratchSpace, materialize

Source = str | None

#: The shard count is reduced to stay within this limit. Having more sources than this is an error.
MAX_CELLS = 1_000_000
_BANDS_PER_PARTITION = 4
_ORDER_BITS = 63
_QUOTA_SCHEMA = pa.schema(
    {
        "named": pa.string(),
        "target": pa.float64(),
        **dict.fromkeys(("source_size", "cell_shard", "cell_size"), pa.int64()),
        **dict.fromkeys(("certain", "pool", "drawn", "stride", "shift"), pa.int64()),
    }
)


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling granularity of a mix.

    The mix contains ``share`` times the word count of the weighted sources and uses each word at
    most ``max_passes`` times. If a partially sampled source would get fewer than ``min_blocks``
    blocks per shard, ``shards`` is reduced first, then ``block_words``. This keeps each source's
    relative deviation from its target within about ``1 / min_blocks``.
    """

    share: float = 1.5
    max_passes: int = 2
    block_words: int = 2048
    shards: int = 64
    min_blocks: int = 200
    seed: int = 0

    def units(self, min_target: Fraction | None, n_sources: int) -> tuple[int, int]:
        """Return a block size in words and a shard count fine enough for the smallest target."""
        shards = min(self.shards, MAX_CELLS // max(n_sources, 1))
        if min_target is None:
            return self.block_words, shards
        word_budget = max(1, min_target // self.min_blocks)
        block_words = min(self.block_words, word_budget)
        return block_words, min(shards, word_budget // block_words)


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float]
) -> dict[Source, float]:
    """Assign the pattern's weights round-robin to the sources, in code-point order, nulls last."""
    source_rows = collect_at_most(
        docs.select(_source()).distinct(), MAX_CELLS, "sources"
    )
    return dict(
        zip(
            sorted((row.source for row in source_rows), key=_nulls_last_key),
            cycle(pattern),
        )
    )


def plan_mix(
    docs: DataFrame, weights: Mapping[Source, float], config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the sampling plan for every row whose ``source`` appears in ``weights``.

    The result has ``key``, ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target``, ``shard``, the number of words ``taken``, and ``spans``, which lists for each pass
    the word ranges (``start``, ``stop``) that fall in selected blocks. The plan depends on the seed
    but not on row order or partitioning.

    Null is treated as a regular source. Null or empty text has size 0, and long text spans multiple
    blocks. Rows with a null id and duplicate rows are each counted separately. Apportionment ties
    go to the earlier source and shard. Empty input returns no rows, and extra columns are ignored
    regardless of their names.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("A source cannot have a negative weight")
    if len(weights) > MAX_CELLS:
        raise ValueError(f"There are more than {MAX_CELLS:,} sources")
    spark = docs.sparkSession
    source_names = _broadcast(
        spark, pa.table({"named": pa.array(list(weights), pa.string())})
    )
    source_matches = F.col("source").eqNullSafe(F.col("named"))
    with ScratchSpace(spark) as scratch:
        doc_sizes = docs.select(
            row_key(),
            _source(),
            WHITESPACE_SPLITTER.count(document_text()).alias("size"),
        )
        rows = scratch.store(
            _with_random_keys(
                doc_sizes.join(source_names, source_matches, "left_semi"), config.seed
            )
        )
        sizes = dict(rows.groupBy("source").agg(F.sum("size")).collect())
        targets = _compute_targets(sizes, weights, config)
        partial_targets = (
            t for s, t in targets.items() if 0 < t < config.max_passes * sizes[s]
        )
        block_words, shards = config.units(
            min(partial_targets, default=None), len(sizes)
        )

        rows = rows.withColumn("shard", F.col("lot") % shards)
        cell_sizes: dict[Source, dict[int, int]] = defaultdict(dict)
        for source, shard, size in (
            rows.groupBy("source", "shard").agg(F.sum("size")).collect()
        ):
            cell_sizes[source][shard] = size
        quotas = pa.Table.from_pylist(
            [*_allocate_quotas(cell_sizes, targets, block_words, config)], _QUOTA_SCHEMA
        )
        cell_matches = source_matches & (F.col("shard") == F.col("cell_shard"))
        rows_with_quotas = _with_offsets(rows, shards).join(
            _broadcast(spark, quotas), cell_matches
        )
        return materialize(
            _select_blocks(rows_with_quotas, block_words, config.max_passes)
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus, with one row per document for each pass that samples from it.

    Fully selected documents keep their text. Partially selected ones keep only the selected
    passages, with a blank line at each gap. The ``n_chars`` column is recomputed if present.
    Documents without words belong to no block and are dropped. Input rows are deduplicated by id,
    source and text before being joined to the plan.
    """

    def build_join_key(key: Column) -> Column:
        return (
            F.struct(key, _source())
            .cast(f"struct<key: {KEY_TYPE}, source: string>")
            .alias("of")
        )

    passes = plan.select(
        build_join_key(F.col("key")), F.explode("spans").alias("spans")
    )
    rows = docs.select(build_join_key(row_key()), F.struct("*").alias("row"))
    deduplicated = first_per_key(
        rows, ["of"], [F.to_json(F.col("row").dropFields("text"))]
    )
    sampled = deduplicated.join(passes.filter(F.size("spans") > 0), "of")
    extracted = sampled.select(
        "row", _extract_passages(F.col("row.text"), F.col("spans")).alias("text")
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return extracted.select(row.alias("row")).select("row.*")


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _nulls_last_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _broadcast(spark: SparkSession, table: pa.Table) -> DataFrame:
    return F.broadcast(spark.createDataFrame(table))


def _with_random_keys(df: DataFrame, seed: int) -> DataFrame:
    """Add a seeded random key, ``lot``. Duplicate rows are numbered so each gets its own key."""
    copy_number = F.explode(F.sequence(F.lit(1), "count")).alias("copy")
    numbered = df.groupBy(*df.columns).count().select(*df.columns, copy_number)
    random_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "key", "copy"), 64 - _ORDER_BITS
    )
    return numbered.withColumn("lot", random_key)


def _compute_targets(
    sizes: Mapping[Source, int], weights: Mapping[Source, float], config: MixConfig
) -> dict[Source, Fraction]:
    sources = sorted(sizes, key=_nulls_last_key)
    total = Fraction(config.share) * sum(sizes.values())
    caps = [config.max_passes * sizes[source] for source in sources]
    return dict(
        zip(
            sources,
            allocate_capped_shares(
                total, [weights[source] for source in sources], caps
            ),
        )
    )


def _allocate_quotas(
    cell_sizes: Mapping[Source, Mapping[int, int]],
    targets: Mapping[Source, Fraction],
    block_words: int,
    config: MixConfig,
) -> Iterator[dict]:
    """Yield one quota row per cell. A source at its cap gets all blocks, including partial ones."""
    sizes = {source: sum(cell_sizes[source].values()) for source in targets}
    available_words = {
        source: {
            shard: config.max_passes * size for shard, size in sorted(shards.items())
        }
        for source, shards in cell_sizes.items()
    }
    full_blocks = {
        s: [words // block_words for words in available_words[s].values()]
        for s in targets
    }
    uncapped_targets = {
        s: t for s, t in targets.items() if t < config.max_passes * sizes[s]
    }
    total_blocks = round(sum(uncapped_targets.values()) / block_words)
    allocations = allocate_sainte_lague(
        total_blocks,
        [*uncapped_targets.values()],
        [sum(full_blocks[s]) for s in uncapped_targets],
    )
    source_quotas = dict(zip(uncapped_targets, allocations))
    for source, shard_words in available_words.items():
        if source in source_quotas:
            quotas = allocate_sainte_lague(
                source_quotas[source], [*shard_words.values()], full_blocks[source]
            )
        else:
            quotas = [
                _count_blocks(words, block_words) for words in shard_words.values()
            ]
        source_fields = {
            "named": source,
            "target": float(targets[source]),
            "source_size": sizes[source],
        }
        for shard, quota in zip(shard_words, quotas):
            size, rng = cell_sizes[source][shard], Random(
                f"{config.seed} {shard} {source!r}"
            )
            sample_params = _plan_cell_sample(
                quota, size, block_words, config.max_passes, rng
            )
            yield {
                **source_fields,
                "cell_shard": shard,
                "cell_size": size,
                **sample_params,
            }


def _count_blocks(words: int, block_words: int) -> int:
    return -(-words // block_words)


def _plan_cell_sample(
    quota: int, size: int, block_words: int, max_passes: int, rng: Random
) -> dict[str, int]:
    """Compute the sampling parameters that fill a cell's quota.

    The first ``certain`` blocks are always selected, and ``drawn`` more are sampled from the next
    ``pool`` blocks. ``stride`` and ``shift`` define a permutation of the pool, so each row can
    determine independently which blocks are sampled.
    """
    pass_ends = [
        _count_blocks(n_passes * size, block_words)
        for n_passes in range(max_passes + 1)
    ]
    guaranteed_blocks = max(blocks for blocks in pass_ends if blocks <= quota)
    pool_end = min(
        [max_passes * size // block_words, *(b for b in pass_ends if b > quota)]
    )
    pool_size = max(1, pool_end - guaranteed_blocks)
    strides = count(rng.randrange(min(pool_size, 1 << 24)) + 1)
    return {
        "certain": guaranteed_blocks,
        "pool": pool_size,
        "drawn": quota - guaranteed_blocks,
        "stride": next(stride for stride in strides if gcd(stride, pool_size) == 1),
        "shift": rng.randrange(pool_size),
    }


def _with_offsets(df: DataFrame, shards: int) -> DataFrame:
    """Add ``offset``, the word count of the cell's preceding documents when ordered by ``lot``."""
    band_bits = (
        _BANDS_PER_PARTITION * get_shuffle_partitions(df) // shards
    ).bit_length()
    band = F.shiftright("lot", _ORDER_BITS - band_bits)
    order_by = ["lot", "key", "copy"]
    running_counts = with_running_count(
        df, ["source", "shard"], band, order_by, F.col("size")
    )
    return running_counts.withColumn("offset", F.col("running_count") - F.col("size"))


def _select_blocks(
    rows_with_quotas: DataFrame, block_words: int, max_passes: int
) -> DataFrame:
    size = F.col("size")

    def block_index(word_offset: Column) -> Column:
        return F.call_function("div", word_offset, F.lit(block_words))

    def is_selected(block: Column) -> Column:
        pool_index = block - F.col("certain")
        rank = F.pmod(pool_index * F.col("stride") + F.col("shift"), F.col("pool"))
        return (size > 0) & (
            (pool_index < 0) | (pool_index < F.col("pool")) & (rank < F.col("drawn"))
        )

    def build_pass_spans(pass_index: int) -> Column:
        doc_start = pass_index * F.col("cell_size") + F.col("offset")
        blocks = F.filter(
            F.sequence(block_index(doc_start), block_index(doc_start + size - 1)),
            is_selected,
        )
        return F.transform(
            blocks,
            lambda block: F.struct(
                F.greatest(block * block_words - doc_start, F.lit(0)).alias("start"),
                F.least((block + 1) * block_words - doc_start, size).alias("stop"),
            ),
        )

    spans = F.array(*map(build_pass_spans, range(max_passes))).alias("spans")
    metadata_columns = (
        "key",
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "shard",
    )
    return rows_with_quotas.select(*metadata_columns, spans).withColumn(
        "taken", _count_words(F.flatten("spans"))
    )


def _count_words(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, span: acc + span.stop - span.start
    )


def _extract_passages(text: Column, spans: Column) -> Column:
    """Extract the words covered by the spans, preserving each word's trailing whitespace."""

    def join_passages(words: Column) -> Column:
        def extract_passage(span: Column, i: Column) -> Column:
            separator = F.when(F.get(spans, i - 1).stop < span.start, "\n\n").otherwise(
                ""
            )
            span_words = F.slice(words, span.start + 1, span.stop - span.start)
            return F.concat(separator, F.array_join(span_words, ""))

        is_fully_selected = _count_words(spans) == F.size(words)
        return F.when(is_fully_selected, text).otherwise(
            F.array_join(F.transform(spans, extract_passage), "")
        )

    words = F.regexp_extract_all(
        text, F.lit(f"{WHITESPACE_SPLITTER.pattern}{WHITESPACE_SPLITTER.separator}*"), 0
    )
    # Bind the words to a lambda argument so they are extracted once rather than once per span.
    return F.transform(F.array(words), join_passages)[0]
