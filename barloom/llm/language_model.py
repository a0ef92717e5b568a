"""Text scoring with an n-gram language model backed by a log-frequency Bloom filter.

Every training n-gram is counted and stored in about two bytes. The filter is sharded by hash range and grows with the
corpus. A small filter is broadcast; for a larger one, the probes are shuffled to the shards instead. Both strategies
give the same result.

The high 32 bits of a hash select the shard, and only the low 32 bits (the fingerprint) are shuffled. Fingerprint
collisions increase the filter's false positives by less than 10%.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    map_slices,
    with_text_columns,
)
from barloom.llm.bloom import build_filter, probe_levels, hash_to_bucket
from barloom.llm.frames import checkpoint_and_release, get_most_frequent
from barloom.llm.ngrams import SmoothingParams, TokenBatch
from barloom.llm.shard_packets import PACKET_SCHEMA, ShardGroups, flat
from barloom.llm.words import factorize
from barloom.workspace import checkpoint

ORDER = 2
CONTEXT_WEIGHT = 0.5
MAX_BROADCAST_BYTES = 2**27
MAX_COMMON_WORDS = 1_000_000

# Each shard holds the n-grams for about this many bytes of text, divided by the model order.
_TEXT_BYTES_PER_SHARD = 2**24
_MIN_SHARDS = 256
_BUNDLE_BYTES = 2**23
_FETCHES = 16
_COUNTS = "counts array<int>, high_halves array<int>"
_PARTIAL_SCORES = "n_tokens long, score double, n_known long, log_counts double, rare_words array<long>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted n-gram language model.

    ``filters`` holds the ``cells`` of each ``shard``; ``vocabulary`` holds the exact ``count`` of each hashed ``word``.
    """

    order: int
    n_shards: int
    filters: DataFrame
    filter_bytes: int
    vocabulary: DataFrame
    n_tokens: int
    n_distinct_tokens: int


def fit_language_model(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Fit a model by counting all n-grams of up to ``order`` tokens in ``docs``. Rows are not deduplicated.

    Each text is split on ASCII whitespace, with A-Z lowercased and one end token appended. Tokens are identified by
    63-bit hashes. Counts are pre-aggregated map-side, so frequent n-grams do not cause skew.
    """
    if order < 1:
        raise ValueError(f"the order must be at least 1, not {order}")
    n_shards = max(_estimate_shard_count(docs, order), _MIN_SHARDS)
    groups = ShardGroups(n_shards)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for bundle in _bundle_batches(batches):
            keys, counts = np.unique(
                _concat_ngrams(TokenBatch(batch["text"], order) for batch in bundle),
                return_counts=True,
            )
            # Words also need exact counts, so include the high 32 bits of their hashes.
            high_halves = pa.array((keys >> 32).astype(np.int32), mask=keys & 1 == 0)
            yield groups.pack(
                keys, counts=pa.array(counts.astype(np.int32)), high_halves=high_halves
            )

    def build_group(packets: pa.Table) -> pa.Table:
        return _build_shards(packets, groups)

    packets = map_slices(
        docs.select("text"), count_ngrams, f"{PACKET_SCHEMA}, {_COUNTS}"
    )
    schema = (
        "shard long, cells binary, words array<long>, counts array<long>, n_tokens long"
    )
    shards = checkpoint_and_release(
        packets.groupBy("group").applyInArrow(build_group, schema)
    )
    totals = shards.agg(
        F.sum(F.length("cells")), F.sum("n_tokens"), F.sum(F.size("words"))
    ).first()
    filter_bytes, *token_totals = (total or 0 for total in totals)
    vocabulary = shards.select(F.inline(F.arrays_zip("words", "counts"))).toDF(
        "word", "count"
    )
    return LanguageModel(
        order,
        n_shards,
        shards.select("shard", "cells"),
        filter_bytes,
        vocabulary,
        *token_totals,
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    context_weight: float = CONTEXT_WEIGHT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Score each row of ``docs``, returning only ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score``.

    ``score`` is the text's log10 probability under the model. Each observed context has interpolation weight
    ``context_weight``, and the remainder goes to the next shorter context. ``unigram_score`` is the baseline: the log10
    probability under exact token counts with add-one smoothing. ``n_known`` is the number of tokens seen in training,
    according to those counts. Up to ``max_common_words`` of the counts are broadcast, which keeps frequent words out of
    the join used to look up the rest.

    Counts are quantized to powers of two, so a context's probabilities sum to only approximately one. Scores are
    comparable between texts under the same model, but perplexities are not comparable between models.

    Each row is scored independently, regardless of its id. A null or empty text is treated as a single end token. A
    model fitted on an empty corpus scores every text as 0.
    """
    if not 0 <= context_weight < 1:
        raise ValueError(
            f"context_weight must be at least 0 and below 1, not {context_weight}"
        )
    common = (
        get_most_frequent(model.vocabulary, max_common_words)
        .select("word", "count")
        .toArrow()
    )
    words = common["word"].to_numpy().view(np.uint64)
    counts = common["count"].to_numpy()
    sort_indices = np.argsort(words)
    denominator = model.n_tokens + model.n_distinct_tokens + 1
    smoothing = SmoothingParams(
        model.order,
        context_weight,
        denominator,
        words[sort_indices],
        counts[sort_indices],
    )
    broadcast_smoothing = docs.sparkSession.sparkContext.broadcast(vars(smoothing))
    probe = (
        _probe_broadcast_filter
        if model.filter_bytes <= max_broadcast_bytes
        else _probe_sharded_filter
    )
    scored = probe(
        docs.select(F.col("doc_id").cast("long"), "text"), model, broadcast_smoothing
    )
    scored = checkpoint_and_release(
        scored.withColumn("row", F.monotonically_increasing_id())
    )

    rare = scored.select("row", F.explode("rare_words").alias("word")).join(
        model.vocabulary, "word"
    )
    rare = rare.groupBy("row").agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * math.log10(denominator)).alias(
            "unigram_score"
        ),
        "score",
    )


def _estimate_shard_count(docs: DataFrame, order: int) -> int:
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return math.ceil(order * text_bytes / _TEXT_BYTES_PER_SHARD)


def _bundle_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Group ``batches`` into bundles of about ``_BUNDLE_BYTES``, whose keys are deduplicated and shuffled together."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered_batch.nbytes for buffered_batch in buffer) >= _BUNDLE_BYTES:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def _concat_ngrams(token_batches: Iterable[TokenBatch]) -> np.ndarray:
    return np.concatenate([tokens.ngrams() for tokens in token_batches])


def _deduplicate_keys(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])]


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, codes = factorize(keys)
    return distinct, np.bincount(codes, counts).astype(np.int64)


def _build_shards(packets: pa.Table, groups: ShardGroups) -> pa.Table:
    """Build the Bloom filter and exact word counts for each non-empty shard in a group."""
    fingerprints = flat(packets["fingerprints"]).view(np.uint32)
    counts = flat(packets["counts"])
    shard_indices = groups.places(packets)
    is_word = fingerprints & 1 == 1
    word_hashes = (
        flat(packets["high_halves"]).astype(np.int64) << 32 | fingerprints[is_word]
    )
    shards = []
    for shard_index in np.flatnonzero(np.bincount(shard_indices)).tolist():
        in_shard = shard_indices == shard_index
        words, word_counts = _sum_by_key(
            word_hashes[in_shard[is_word]], counts[in_shard & is_word]
        )
        cells = build_filter(
            *_sum_by_key(fingerprints[in_shard], counts[in_shard])
        ).tobytes()
        shards.append(
            (
                packets["group"][0].as_py() * groups.span + shard_index,
                cells,
                words,
                word_counts,
                word_counts.sum(),
            )
        )
    return pa.table(
        [list(column) for column in zip(*shards)],
        ["shard", "cells", "words", "counts", "n_tokens"],
    )


def _collect_filter(model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Collect the filter one partition at a time, returning the concatenated cells and the shard offsets."""
    sizes = dict(model.filters.select("shard", F.length("cells")).collect())
    offsets = np.cumsum(
        [0, *(sizes.get(shard, 0) // 8 for shard in range(model.n_shards))]
    )
    cells = np.empty(offsets[-1], np.uint64)
    for shard, shard_cells in model.filters.coalesce(_FETCHES).toLocalIterator():
        cells[offsets[shard] : offsets[shard + 1]] = np.frombuffer(
            shard_cells, np.uint64
        )
    return cells, offsets


def _probe_broadcast_filter(
    docs: DataFrame, model: LanguageModel, smoothing: Broadcast
) -> DataFrame:
    """Broadcast the entire filter and score ``docs`` in a single pass without a shuffle."""
    order, n_shards = model.order, model.n_shards
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(_collect_filter(model))

    def get_levels(keys: np.ndarray) -> np.ndarray:
        return probe_levels(
            *broadcast_filter.value,
            hash_to_bucket(keys, n_shards),
            keys.astype(np.uint32),
        )

    def score_batch(texts: pa.Array) -> Columns:
        return SmoothingParams(**smoothing.value).score(
            TokenBatch(texts, order), get_levels
        )

    return with_text_columns(docs, score_batch, _PARTIAL_SCORES).drop("text")


def _probe_sharded_filter(
    docs: DataFrame, model: LanguageModel, smoothing: Broadcast
) -> DataFrame:
    """Score against a filter of any size by shuffling each bundle's keys to the shards and joining the levels back."""
    order = model.order
    groups = ShardGroups(model.n_shards)
    schema = f"doc_id long, {_PARTIAL_SCORES}"
    arrow_schema = ddl_to_arrow_schema(schema)

    def serialize_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for bundle in _bundle_batches(batches):
            yield {"rows": [_compress_bundle(bundle)]}

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle_id, rows in zip(batch["bundle"], batch["rows"]):
                packets = groups.pack(
                    _deduplicate_keys(
                        _concat_ngrams(
                            TokenBatch(doc_batch["text"], order)
                            for doc_batch in _decompress_bundle(rows)
                        )
                    )
                )
                yield pa.record_batch(
                    {"bundle": pa.repeat(bundle_id, len(packets["group"])), **packets}
                )

    def probe_group(probes: pa.Table, filters: pa.Table) -> pa.Table:
        return _probe_shard_group(probes, filters, groups)

    def score_bundle(serialized: pa.Table, probe_results: pa.Table) -> pa.Table:
        bundle = _decompress_bundle(serialized["rows"][0])
        token_batches = [TokenBatch(batch["text"], order) for batch in bundle]
        probe_keys = _deduplicate_keys(_concat_ngrams(token_batches))
        levels = flat(probe_results.sort_by("group")["levels"])
        params = SmoothingParams(**smoothing.value)
        scores = (
            params.score(tokens, lambda keys: levels[probe_keys.searchsorted(keys)])
            for tokens in token_batches
        )
        scored = (
            {"doc_id": batch["doc_id"], **batch_scores}
            for batch, batch_scores in zip(bundle, scores)
        )
        return pa.concat_tables(
            pa.table(columns, schema=arrow_schema) for columns in scored
        )

    bundles = checkpoint(
        map_slices(docs, serialize_bundles, "rows binary").withColumn(
            "bundle", F.monotonically_increasing_id()
        )
    )
    # If the input is larger than the training corpus, replicate each group and salt the probes to spread the load.
    n_replicas = max(math.ceil(_estimate_shard_count(docs, order) / model.n_shards), 1)
    probes = bundles.mapInArrow(build_probes, f"bundle long, {PACKET_SCHEMA}")
    probes = probes.withColumn(
        "copy", F.pmod(F.hash("bundle"), F.lit(n_replicas))
    ).groupBy("group", "copy")
    filters = model.filters.withColumn("group", F.expr(f"shard div {groups.span}"))
    filters = filters.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    ).groupBy("group", "copy")
    probe_results = probes.cogroup(filters).applyInArrow(
        probe_group, "bundle long, group long, levels array<byte>"
    )
    return (
        bundles.groupBy("bundle")
        .cogroup(probe_results.groupBy("bundle"))
        .applyInArrow(score_bundle, schema)
    )


def _compress_bundle(bundle: list[pa.RecordBatch]) -> bytes:
    """Serialize ``bundle`` as a zstd-compressed Arrow IPC stream, for storage until its probe results are ready."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, bundle[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as stream:
        for batch in bundle:
            stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _decompress_bundle(rows: pa.Scalar) -> list[pa.RecordBatch]:
    return list(pa.ipc.open_stream(rows.as_py()))


def _probe_shard_group(
    probes: pa.Table, filters: pa.Table, groups: ShardGroups
) -> pa.Table:
    """Look up the level of each probe key in one shard group. Shards with no training data have no filter."""
    keys = flat(probes["fingerprints"]).view(np.uint32)
    shard_indices = groups.places(probes)
    levels = np.zeros(len(keys), np.int8)
    for shard in filters.to_pylist():
        cells = np.frombuffer(shard["cells"], np.uint64)
        positions = np.flatnonzero(shard_indices == shard["shard"] % groups.span)
        levels[positions] = probe_levels(
            cells, np.array([0, len(cells)]), np.zeros_like(positions), keys[positions]
        )
    offsets = np.cumsum([0, *pc.list_value_length(probes["fingerprints"]).to_numpy()])
    return probes.select(["bundle", "group"]).append_column(
        "levels", pa.ListArray.from_arrays(offsets, levels)
    )
