"""License text detection by diagonal voting.

Document word n-grams are hashed and joined to template n-grams. Each match votes for a *diagonal*:
its position in the document minus its position in the template. An exact copy of a template puts
all its votes on one diagonal, and an inserted or deleted word shifts the remaining votes to a
neighbouring one. Neighbouring diagonals are therefore merged into bands, and a band with enough
votes is verified against the actual words. Only votes are shuffled, never the full text.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.llm.documents import row_key, document_text
from forecourt.llm.license_templates import TEMPLATES, Template
from forecourt.llm.tasks import distribute_package
from forecourt.llm.words import ALPHANUMERIC_SPLITTER, lower_ascii
from forecourt.sources.scratch import materialize

GRAM_WORDS = 3
#: The maximum number of consecutive words inserted, deleted or substituted in a fuzzy match.
MAX_GAP = 8
#: Above this total template word count, use a shuffle join instead of a broadcast join.
MAX_BROADCAST_WORDS = 2_000_000

_SPANS_TYPE = (
    "array<struct<first_word: bigint, last_word: bigint, template: int, score: double>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "first_word": "int64",
            "last_word": "int64",
            "template": "int32",
            "score": "double",
        }
    )
)


class _Wording(NamedTuple):
    """A tokenized template and the minimum number of its words that a span must match."""

    words: list[str]
    needed: int

    @classmethod
    def of(cls, template: Template) -> "_Wording":
        words = re.findall(
            ALPHANUMERIC_SPLITTER.pattern, template.text.encode().lower().decode()
        )
        if not words:
            raise ValueError(f"A template for {template.label} has no words")
        return cls(words, -(-len(words) * template.min_percent // 100))

    @property
    def width(self) -> int:
        return min(GRAM_WORDS, len(self.words))

    @property
    def max_gap(self) -> int:
        return MAX_GAP if self.needed < len(self.words) else 0


class _AlignmentChain(NamedTuple):
    """A chain of votes at increasing document and template positions, tracked by its last vote."""

    matched: int
    first_word: int
    word: int
    place: int


def find_license_spans(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return ``key`` and ``spans`` for documents that match a template; see :func:`scan`."""
    wordings = [_Wording.of(template) for template in templates]
    ngrams = _rolling_grams(
        docs, sorted({wording.width for wording in wordings} or {GRAM_WORDS})
    )
    votes = ngrams.join(_template_grams(docs.sparkSession, wordings), "hash")
    distribute_package(docs.sparkSession)

    @F.arrow_udf(_SPANS_TYPE)
    def verify_bands_udf(bands: pa.Array) -> pa.Array:
        return pa.array(
            [_verify_bands(doc_bands.as_py(), wordings) for doc_bands in bands],
            _SPANS_ARROW_TYPE,
        )

    candidates = F.collect_list(F.struct("template", "votes")).alias("bands")
    by_document = (
        _find_candidate_bands(_group_by_diagonal(votes)).groupBy("key").agg(candidates)
    )
    spans = materialize(
        by_document.select("key", verify_bands_udf("bands").alias("spans"))
    )
    return spans.filter(F.size("spans") > 0)


def scan(docs: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``spans``, sorted ``labels`` and the best ``score`` per row.

    A span has zero-based ``first_word`` and ``last_word`` positions, a ``template`` index and a
    ``score``: the matched word count divided by the longer of the span and template lengths. Every
    occurrence of an exact template is a span. Among overlapping fuzzy matches, the highest score
    is kept, with ties going to the earlier template.

    Matching ignores ASCII case and ASCII punctuation. A null or empty text has no spans and score
    0, and long texts are not truncated. Duplicate rows and null ids each get their own result.
    Empty input returns no rows, and extra columns are ignored regardless of their names.
    """
    word_counts = docs.select(
        row_key(), ALPHANUMERIC_SPLITTER.count(document_text()).alias("n_words")
    )
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    template_labels = F.array(*(F.lit(template.label) for template in templates)).cast(
        "array<string>"
    )
    labels = F.transform(spans, lambda span: template_labels[span.template])
    return word_counts.join(find_license_spans(docs, templates), "key", "left").select(
        "key.doc_id",
        "n_words",
        spans.alias("spans"),
        F.sort_array(F.array_distinct(labels)).alias("labels"),
        F.coalesce(F.array_max(spans.score), F.lit(0.0)).alias("score"),
    )


def _rolling_grams(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per ``word`` position and width, with the n-gram (``run``) and a ``hash``."""
    tokenized = docs.select(
        row_key(),
        ALPHANUMERIC_SPLITTER.extract(lower_ascii(document_text())).alias("words"),
    )
    names = [f"word{i}" for i in range(max(widths))]
    shifted = (
        F.slice("words", i + 1, F.size("words")).alias(name)
        for i, name in enumerate(names)
    )
    ngrams = tokenized.select(
        "key", F.posexplode(F.arrays_zip(*shifted)).alias("word", "run")
    )
    word_cols = [F.col("run")[name] for name in names]
    hashes = (
        F.when(word_cols[n - 1].isNotNull(), F.xxhash64(*word_cols[:n])) for n in widths
    )
    return ngrams.select(
        "key", "word", "run", F.explode(F.array(*hashes)).alias("hash")
    )


def _template_grams(spark: SparkSession, wordings: Sequence[_Wording]) -> DataFrame:
    fields = dict.fromkeys(("template", "place", "max_gap", "min_votes"), pa.int32())
    schema = pa.schema({**fields, "words": pa.list_(pa.string())})
    rows = [
        (
            template_id,
            pos,
            wording.max_gap,
            -(-wording.needed // wording.width),
            wording.words[pos : pos + wording.width],
        )
        for template_id, wording in enumerate(wordings)
        for pos in range(len(wording.words) - wording.width + 1)
    ]
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    ngrams = spark.createDataFrame(table).select(
        *fields, F.xxhash64("words").alias("hash")
    )
    return F.broadcast(ngrams) if len(rows) <= MAX_BROADCAST_WORDS else ngrams


def _group_by_diagonal(votes: DataFrame) -> DataFrame:
    """Group votes by diagonal. Each diagonal has at most one vote per template word."""
    diagonal = (F.col("word") - F.col("place")).alias("diagonal")
    return votes.groupBy("key", "template", "max_gap", "min_votes", diagonal).agg(
        F.collect_set(F.struct("word", "place", "run")).alias("votes")
    )


def _find_candidate_bands(diagonals: DataFrame) -> DataFrame:
    """Merge neighbouring diagonals, and keep the bands whose votes could cover enough words."""
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(window)
    flagged = diagonals.repartition("key").withColumn(
        "is_apart", gap > F.col("max_gap")
    )
    return (
        flagged.withColumn("band", F.count_if("is_apart").over(window))
        .groupBy("key", "template", "min_votes", "band")
        .agg(F.flatten(F.collect_list("votes")).alias("votes"))
        .filter(F.size("votes") >= F.col("min_votes"))
    )


def _verify_bands(
    bands: list[dict], wordings: Sequence[_Wording]
) -> list[tuple[int, int, int, float]]:
    """Verify one document's candidate bands and return its spans, sorted by position."""
    candidates = sorted(
        (-score, band["template"], first, last)
        for band in bands
        for first, last, score in _align(band["votes"], wordings[band["template"]])
    )
    spans, covered_positions = [], set()
    for neg_score, template_id, first, last in candidates:
        if wordings[template_id].max_gap:
            if not covered_positions.isdisjoint(range(first, last + 1)):
                continue
            covered_positions.update(range(first, last + 1))
        spans.append((first, last, template_id, -neg_score))
    return sorted(spans)


def _align(votes: list[dict], wording: _Wording) -> Iterator[tuple[int, int, float]]:
    """Drop hash collisions, chain the remaining votes and yield spans that match enough words."""
    words, width = wording.words, wording.width
    max_step = width + wording.max_gap if wording.max_gap else 1
    matches = sorted(
        (vote["word"], vote["place"])
        for vote in votes
        if [*vote["run"].values()][:width]
        == words[vote["place"] : vote["place"] + width]
    )
    active_chains: list[_AlignmentChain] = []
    for doc_pos, template_pos in matches:
        active_chains = [
            chain for chain in active_chains if doc_pos - chain.word <= max_step
        ]
        extensions = (
            (
                chain.matched
                + min(width, doc_pos - chain.word, template_pos - chain.place),
                chain.first_word,
            )
            for chain in active_chains
            if chain.word < doc_pos and 0 < template_pos - chain.place <= max_step
        )
        n_matched, first = max(extensions, default=(width, doc_pos))
        active_chains.append(_AlignmentChain(n_matched, first, doc_pos, template_pos))
        if n_matched >= wording.needed:
            yield first, doc_pos + width - 1, n_matched / max(
                len(words), doc_pos + width - first
            )
