"""Topic modelling of event notes (e.g. power, rail, farming), with monthly topic shares.

Notes mostly repeat the structured columns: actors, location and event type. Those words are
removed first, so that topics describe what the event affected rather than reproducing its type.

The model is a mixture of word distributions, fitted to all notes by expectation-maximisation.
Weights are stored in a DataFrame with one row per word, so the vocabulary size is unbounded. Sums
use fixed-point integers, which makes the result independent of partitioning and row order.
"""

import math
from collections.abc import Iterable

import numpy as np
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import month_start
from daybook.functions.measures import total
from daybook.functions.text import tokenize_lowercase
from daybook.operators.joins import join_per_key, top_per_group
from daybook.session import materialize

# Document frequency bounds for vocabulary words: minimum count and maximum fraction of notes.
MIN_DOC_COUNT = 3
MAX_DOC_FRACTION = 0.18

# A word is treated as a proxy for the event type if the total variation distance (0 to 1) between
# its sub-type distribution and the overall one exceeds this, after allowing for sampling noise.
MAX_TYPE_DISTANCE = 0.3


# Probabilities and log probabilities are summed as fixed-point integers with this scale factor.
FIXED_POINT_SCALE = 10_000
SMOOTHING = 0.05

# Each topic is initialised from one seed word, chosen among this many frequent words per topic.
CANDIDATES_PER_TOPIC = 12


def build_word_bags(events: DataFrame) -> DataFrame:
    """Count notes per month, sub-type and set of `words`, with a hash of the set as `bag`.

    Words from the event's own actor and location names are excluded.
    """
    entity_tokens = tokenize_lowercase(F.concat_ws(" ", "actor1", "actor2", "location"))
    words = F.sort_array(
        F.array_except(tokenize_lowercase(F.col("notes")), entity_tokens)
    )
    month = month_start(F.col("event_date")).alias("month")
    with_notes = events.filter(F.col("notes").isNotNull())
    bag_counts = with_notes.groupBy(
        month, "sub_event_type", words.alias("words")
    ).count()
    return bag_counts.withColumn("bag", F.unhex(F.md5(F.array_join("words", " "))))


def build_topic_vocabulary(notes: DataFrame) -> DataFrame:
    """Return each vocabulary `word` with its document frequency, `n_with_word`.

    Excludes stop words, event type proxies, and words that are too short, rare or frequent.
    """
    (n_notes,) = notes.agg(total("count")).first()
    type_share = F.try_divide(F.sum("count"), F.lit(n_notes)).alias("type_share")
    type_shares = notes.groupBy("sub_event_type").agg(type_share)
    word = F.col("word")
    n_with_word = F.col("n_with_word")
    counts = materialize(
        notes.select("sub_event_type", "count", F.explode_outer("words").alias("word"))
        .groupBy(word, "sub_event_type")
        .agg(total("count").alias("count"))
    )
    candidates = (
        counts.filter(F.length(word) > 2)
        .filter(~word.isin(StopWordsRemover.loadDefaultStopWords("english")))
        .groupBy(word)
        .agg(total("count").alias("n_with_word"))
        .filter(n_with_word.between(MIN_DOC_COUNT, MAX_DOC_FRACTION * n_notes))
    )
    excess_share = F.greatest(
        F.col("count") / n_with_word - F.col("type_share"), F.lit(0.0)
    )
    noise_margin = 1.5 / F.sqrt(n_with_word)
    return (
        join_per_key(
            join_per_key(counts, candidates, ["word"]), type_shares, ["sub_event_type"]
        )
        .groupBy(word, n_with_word)
        .agg(
            (F.sum(_to_fixed_point(excess_share)) / FIXED_POINT_SCALE).alias("distance")
        )
        .filter(F.col("distance") <= MAX_TYPE_DISTANCE + noise_margin)
        .drop("distance")
    )


def note_topics(
    events: DataFrame, n_topics: int = 10, iterations: int = 5, n_top_words: int = 8
) -> DataFrame:
    """Fit the topic model and return `top_words`, `n_notes` and `share` per month and topic.

    Each note counts towards `n_notes` of its dominant topic, or of a null `topic` if it has no
    vocabulary words. Shares sum to 1 per month. Fewer than `n_topics` topics are returned only if
    the vocabulary has fewer words than that.
    """
    notes = materialize(build_word_bags(events))
    vocabulary = materialize(build_topic_vocabulary(notes))
    bags = notes.groupBy("bag").agg(
        F.first("words").alias("words"), total("count").alias("count")
    )
    bag_words = bags.select("bag", "count", F.explode("words").alias("word"))
    postings = materialize(
        join_per_key(bag_words, vocabulary.select("word"), ["word"], "left_semi")
    )

    seeds = _select_seed_words(postings, vocabulary, n_topics)
    initial_mixture = _long_array(
        F.max((F.col("word") == seed).cast("long")) * FIXED_POINT_SCALE
        for seed in seeds
    )
    mixtures = (
        postings.filter(F.col("word").isin(seeds))
        .groupBy("bag")
        .agg(initial_mixture.alias("mix"))
    )
    for _ in range(iterations):
        weights = materialize(_word_weights(postings, mixtures, len(seeds)))
        mixtures = _infer_topic_mixtures(postings, weights, len(seeds))
    return (
        _aggregate_topics_by_month(notes, mixtures)
        .join(_top_words(weights, n_top_words), "topic", "left")
        .select("month", "topic", "top_words", "n_notes", "share")
    )


def _to_fixed_point(value: Column) -> Column:
    return F.floor(value * FIXED_POINT_SCALE + 0.5)


def _long_array(values: Iterable[Column]) -> Column:
    return F.array(*values).cast("array<long>")


def _select_seed_words(
    postings: DataFrame, vocabulary: DataFrame, n_topics: int
) -> list[str]:
    """Greedily select frequent words with dissimilar co-occurrence vectors as topic seeds."""
    by_frequency = vocabulary.orderBy(F.desc("n_with_word"), "word").select("word")
    words = [word for (word,) in by_frequency.take(CANDIDATES_PER_TOPIC * n_topics)]
    if not words:
        return []
    word_index = F.array_position(F.lit(words), F.col("word")) - 1
    by_bag = postings.filter(F.col("word").isin(words)).groupBy("bag", "count")
    pairs = (
        by_bag.agg(F.collect_list(word_index).alias("numbers"))
        .select("count", "numbers", F.explode("numbers").alias("a"))
        .select("count", "a", F.explode("numbers").alias("b"))
    )
    cooccurrence = np.zeros((len(words), len(words)))
    for a, b, n_notes in pairs.groupBy("a", "b").agg(total("count")).collect():
        cooccurrence[a, b] = n_notes

    # Association measures how far co-occurrence exceeds the count expected under independence.
    np.fill_diagonal(cooccurrence, 0)
    expected = np.outer(cooccurrence.sum(axis=0), cooccurrence.sum(axis=0)) / max(
        cooccurrence.sum(), 1
    )
    association = (cooccurrence - expected).clip(min=0) / np.sqrt(expected + 1)
    norms = np.linalg.norm(association, axis=1)
    unit_vectors = association / np.maximum(norms, 1e-9)[:, None]
    scores, selected = norms + 1e-9, []
    while len(selected) < min(n_topics, len(words)):
        selected.append(int(scores.argmax()))
        scores = np.minimum(
            scores,
            (norms + 1e-9) * (1 - unit_vectors @ unit_vectors[selected[-1]]) ** 2,
        )
        scores[selected] = -1
    return [words[index] for index in selected]


def _word_weights(postings: DataFrame, mixtures: DataFrame, n_topics: int) -> DataFrame:
    """M-step: compute each word's `weights`, its note counts weighted by topic probability."""
    with_mixtures = join_per_key(postings, mixtures, ["bag"], "left")
    weighted_counts = (
        total(F.col("count") * F.col("mix")[topic]) for topic in range(n_topics)
    )
    return with_mixtures.groupBy("word").agg(
        _long_array(weighted_counts).alias("weights")
    )


def _infer_topic_mixtures(
    postings: DataFrame, weights: DataFrame, n_topics: int
) -> DataFrame:
    """E-step: compute each bag's `mix`, the posterior topic probabilities given its words."""
    topics = range(n_topics)
    topic_totals = [
        F.sum(F.col("weights")[topic].cast("decimal(38)")) for topic in topics
    ]
    n_words, *topic_totals = weights.agg(F.count("*"), *topic_totals).first()
    log_likelihoods = (
        F.log(F.col("weights")[topic] / FIXED_POINT_SCALE + SMOOTHING)
        - math.log(float(topic_totals[topic]) / FIXED_POINT_SCALE + SMOOTHING * n_words)
        for topic in topics
    )
    word_log_probs = weights.select(
        "word", _long_array(map(_to_fixed_point, log_likelihoods)).alias("logs")
    )
    log_probs = F.col("logs")
    return (
        join_per_key(postings, word_log_probs, ["word"])
        .groupBy("bag")
        .agg(_long_array(F.sum(log_probs[topic]) for topic in topics).alias("logs"))
        .withColumn(
            "odds",
            F.transform(
                log_probs,
                lambda x: F.exp((x - F.array_max(log_probs)) / FIXED_POINT_SCALE),
            ),
        )
        .select("bag", _normalized(F.col("odds")).alias("mix"))
    )


def _normalized(odds: Column) -> Column:
    return F.aggregate(
        odds,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda odds_sum: F.transform(odds, lambda x: _to_fixed_point(x / odds_sum)),
    )


def _top_words(weights: DataFrame, n_words: int) -> DataFrame:
    by_topic = weights.select("word", F.posexplode("weights").alias("index", "weight"))
    top_words = top_per_group(by_topic, ["index"], [F.desc("weight"), "word"], n_words)
    sorted_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return top_words.groupBy((F.col("index") + 1).alias("topic")).agg(
        F.array_join(sorted_words, ", ").alias("top_words")
    )


def _aggregate_topics_by_month(notes: DataFrame, mixtures: DataFrame) -> DataFrame:
    """Count notes by dominant topic and compute each topic's share, per month.

    Notes without a mixture are assigned entirely to the null topic.
    """
    mixture = F.col("mix")
    index = F.col("index")
    count = F.col("count")
    dominant_topic = F.array_position(mixture, F.array_max(mixture)) - 1
    topic_totals = (
        join_per_key(notes.select("month", "bag", "count"), mixtures, ["bag"], "left")
        .withColumn("leading", dominant_topic)
        .select(
            "month",
            "leading",
            count,
            F.posexplode_outer(mixture).alias("index", "weight"),
        )
        .groupBy("month", (index + 1).alias("topic"))
        .agg(
            total(F.when(index.eqNullSafe(F.col("leading")), count)).alias("n_notes"),
            F.sum(F.coalesce("weight", F.lit(FIXED_POINT_SCALE)) * count).alias(
                "weight"
            ),
        )
    )
    monthly_total = F.sum("weight").over(Window.partitionBy("month"))
    return topic_totals.withColumn("share", F.col("weight") / monthly_total)
