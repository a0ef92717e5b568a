"""Word-based language identification with character n-gram backoff (Jauhiainen et al., VarDial 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary (OOV) word is
scored by the mean log frequency of its longest character n-grams seen in any language.

No training features are pruned. The most frequent ones are broadcast for map-side lookup, which keeps them out of the
joins used to look up the rest.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import Columns, map_slices, with_text_columns
from barloom.llm.frames import (
    document_key,
    get_most_frequent,
    get_unused_column_name,
    with_lookup,
)
from barloom.llm.language_features import WORD_TABLE, FeatureIndex, count_features
from barloom.workspace import materialize_to_parquet

UNDETERMINED = "und"
LONGEST_NGRAM = 4
MAX_BROADCAST_ENTRIES = 1_000_000


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted profiles: an in-memory index of ``common`` features and a DataFrame of ``rare`` features.

    ``rare`` has the columns ``table``, ``key`` and ``gains`` (one per language). A gain is the log ratio of a feature's
    frequency to the missing-feature penalty, which is half the minimum frequency in its table. A missing feature
    therefore has zero gain.
    """

    languages: list[str]
    common: FeatureIndex
    rare: DataFrame


def fit_language_profiles(
    docs: DataFrame,
    longest_ngram: int = LONGEST_NGRAM,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> LanguageProfiles:
    """Fit profiles from the word and character n-gram counts of documents with a non-null ``lang``.

    At most ``max_broadcast_entries`` (feature, language) pairs are collected and broadcast. This limit affects only
    the query plan, never the predictions. Rows are not deduplicated. Languages whose texts have no letters are skipped.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for table, keys, counts in count_features(texts, longest_ngram):
                    group_columns = {
                        "lang": pa.repeat(language, len(keys)),
                        "table": np.full(len(keys), table),
                    }
                    yield {**group_columns, "key": keys.view(np.int64), "count": counts}

    labelled_docs = docs.where(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), "text"
    )
    labels = sorted(labelled_docs.agg(F.collect_set("lang")).first()[0])
    label_counts = F.array(
        *(F.sum(F.when(F.col("lang") == label, F.col("count"))) for label in labels)
    ).cast("array<long>")
    partial_counts = map_slices(
        labelled_docs, count_batches, "lang string, table int, key long, count long"
    )
    counts = materialize_to_parquet(
        partial_counts.groupBy("table", "key").agg(label_counts.alias("counts")),
        "feature-counts",
    )
    label_indices, gains = _compute_feature_gains(counts, longest_ngram)
    total = F.aggregate(
        F.array_compact("counts"), F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    features = counts.select("table", "key", total.alias("count"), gains.alias("gains"))

    common, rare = _split_by_frequency(features, max_broadcast_entries)
    keys = common["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    sorted_arrays = (
        keys[order],
        common["language"].to_numpy()[order],
        common["gain"].to_numpy()[order],
    )
    index = FeatureIndex(len(label_indices), longest_ngram, *sorted_arrays)
    return LanguageProfiles([labels[i] for i in label_indices], index, rare)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the predicted language ``lang_pred`` and ``score``, its probability among the fitted languages, to ``docs``.

    Each row is classified independently from its text alone, regardless of its id. Ties (e.g. for an unseen script)
    resolve to the first language in sort order. The result is "und" with score 0 if the text is null or has no
    letters, or if no languages were fitted.

    Each text's uncommon words are shuffled once. Predictions are then joined back to ``docs``, which shuffles the text
    column only if the caller retains it.

    Texts are never truncated, and empty input produces empty output. Existing columns are preserved unless an output
    column has the same name.
    """
    defaults = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
    if not profiles.languages:
        return docs.withColumns(defaults)
    index = docs.sparkSession.sparkContext.broadcast(vars(profiles.common))
    predictions = _compute_document_gains(docs, profiles, index).select(
        "key", _predict_language(profiles.languages).alias("value")
    )
    temp_col = get_unused_column_name(docs, "verdict")
    joined = with_lookup(
        docs, document_key(), predictions.dropDuplicates(["key"]), temp_col
    )
    output_columns = {
        field: F.coalesce(F.col(temp_col)[field], default)
        for field, default in defaults.items()
    }
    return joined.withColumns(output_columns).drop(temp_col)


def _compute_feature_gains(
    counts: DataFrame, longest_ngram: int
) -> tuple[list[int], Column]:
    """Return the indices of the labels with any feature in ``counts``, and a column of gains for those labels."""
    entries = counts.select(
        "table", F.posexplode("counts").alias("label", "count")
    ).dropna()
    stats = (
        entries.groupBy("table", "label").agg(F.sum("count"), F.min("count")).collect()
    )
    penalties = np.ones(longest_ngram + 1)
    totals = defaultdict(lambda: np.ones(longest_ngram + 1))
    for table, label, total, min_count in stats:
        penalties[table] = min(penalties[table], min_count / total / 2)
        totals[label][table] = total

    def compute_gain(label: int) -> Column:
        pseudocount = F.lit((totals[label] * penalties).tolist())[F.col("table")]
        return F.coalesce(F.log(F.col("counts")[label] / pseudocount), F.lit(0.0))

    return sorted(totals), F.array(*map(compute_gain, sorted(totals))).cast(
        "array<double>"
    )


def _split_by_frequency(
    features: DataFrame, max_entries: int
) -> tuple[pa.Table, DataFrame]:
    """Split ``features`` into at most ``max_entries`` of the most frequent (feature, language) entries, and the rest.

    A common word must also account for at least ``1 / max_entries`` of all word occurrences. The fraction of a text
    that needs the join then depends on its language rather than on corpus size, and n-grams use the spare capacity.
    """
    is_word = F.col("table") == WORD_TABLE
    n_words = features.where(is_word).agg(F.sum("count")).first()[0] or 0
    eligible = ~is_word | (F.col("count") >= n_words / max(max_entries, 1))
    # All entries for a feature share the same count, so they are either all common or all rare.
    entries = features.where(eligible).select(
        "key", "count", F.posexplode("gains").alias("language", "gain")
    )
    common = get_most_frequent(entries.where("gain > 0"), max_entries).toArrow()
    is_common = (
        eligible & (F.col("count") >= pc.min(common["count"]).as_py())
        if len(common)
        else F.lit(False)
    )
    return common, features.where(~is_common).drop("count")


def _compute_document_gains(
    docs: DataFrame, profiles: LanguageProfiles, index: Broadcast
) -> DataFrame:
    """Return the document ``key`` and summed ``gains`` of common, rare and OOV words for each row with a letter."""
    common = with_text_columns(
        docs.select(document_key().alias("document"), "text"),
        lambda texts: FeatureIndex(**index.value).score_words(texts),
        "has_letter boolean, gains array<double>, other_words array<struct<text: string, times: long>>",
    )
    common = (
        common.where("has_letter")
        .drop("text")
        .withColumn("row", F.monotonically_increasing_id())
    )
    common = materialize_to_parquet(common, "word-gains")
    rare_words = profiles.rare.where(F.col("table") == WORD_TABLE)
    doc_words = common.select("row", F.inline("other_words")).join(
        rare_words, F.xxhash64("text") == F.col("key"), "left"
    )
    doc_words = materialize_to_parquet(
        doc_words.select(
            "row",
            "times",
            "gains",
            F.when(F.isnull("gains"), F.col("text")).alias("text"),
        ),
        "uses",
    )
    oov_gains = _back_off_to_ngrams(
        doc_words.where(F.isnotnull("text")).drop("gains"), profiles, index
    )
    uncommon_gains = (
        doc_words.where(F.isnull("text")).drop("text").unionByName(oov_gains)
    )
    partial_gains = common.select("row", "document", F.lit(1).alias("times"), "gains")
    partial_gains = partial_gains.unionByName(uncommon_gains, allowMissingColumns=True)
    key = F.first("document", ignorenulls=True).alias("key")
    return partial_gains.groupBy("row").agg(key, _sum_gains(profiles, F.col("times")))


def _back_off_to_ngrams(
    oov_words: DataFrame, profiles: LanguageProfiles, index: Broadcast
) -> DataFrame:
    """Return ``row``, ``times`` and ``gains`` for each OOV word in a row, averaging over its longest known n-grams."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for word_ids, columns in FeatureIndex(**index.value).back_off(
                batch["text"]
            ):
                yield {
                    **{
                        name: batch[name].take(word_ids)
                        for name in ("row", "word", "times")
                    },
                    **columns,
                }

    schema = "row long, word long, times long, n int, known long, gains array<double>, other_ngrams array<long>"
    common = map_slices(
        oov_words.withColumn("word", F.monotonically_increasing_id()),
        score_batches,
        schema,
    )
    common = materialize_to_parquet(common, "ngram-gains")
    unmatched = common.select(
        "row",
        "word",
        "times",
        "n",
        F.lit(1).alias("known"),
        F.explode("other_ngrams").alias("key"),
    )
    rare = unmatched.join(
        profiles.rare.where(F.col("table") != WORD_TABLE), "key"
    ).drop("key", "table")
    matches = (
        common.where("known > 0")
        .drop("other_ngrams")
        .unionByName(rare)
        .repartition("row")
    )
    sums = matches.groupBy("row", "word", "times", "n").agg(
        F.sum("known").alias("known"), _sum_gains(profiles)
    )
    mean_gains = F.transform("gains", lambda gain: gain / F.col("known"))
    return (
        sums.groupBy("row", "word", "times")
        .agg(F.max_by(mean_gains, "n").alias("gains"))
        .drop("word")
    )


def _sum_gains(profiles: LanguageProfiles, weight: Column | int = 1) -> Column:
    """Build an aggregate expression for the weighted sum of ``gains`` per language."""
    sums = (
        F.sum(F.col("gains")[language] * weight)
        for language in range(len(profiles.languages))
    )
    return F.array(*sums).alias("gains")


def _predict_language(languages: list[str]) -> Column:
    """Return the language with the highest gain and its softmax probability. Ties resolve to the first language."""
    max_gain = F.array_max("gains")
    language = F.get(
        F.lit(languages), F.array_position("gains", max_gain).cast("int") - 1
    )
    odds = F.zip_with(
        "gains",
        F.array_repeat(max_gain, len(languages)),
        lambda gain, offset: F.exp(gain - offset),
    )
    score = 1 / F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)
    return F.struct(language.alias("lang_pred"), score.alias("score"))
