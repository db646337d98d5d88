"""Actor activity and network analysis. Names are matched exactly as spelled in the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.measures import total, totals
from daybook.operators.components import connected_components
from daybook.operators.joins import distinct_days_array, join_per_key
from daybook.session import materialize

# Checkpoint interval for the PageRank scores. Bounds both the query plan size and the
# recomputation needed when an executor is lost.
_ITERATIONS_PER_CHECKPOINT = 7


def _filter_two_actor_events(events: DataFrame) -> DataFrame:
    """Return events with two distinct, non-null actors."""
    return events.filter(F.col("actor1") != F.col("actor2"))


def actor_pair_totals(events: DataFrame) -> DataFrame:
    """Aggregate events per unordered actor pair, including how many each actor initiated."""
    actor1, actor2 = F.col("actor1"), F.col("actor2")
    return (
        _filter_two_actor_events(events)
        .groupBy(
            F.least(actor1, actor2).alias("actor_a"),
            F.greatest(actor1, actor2).alias("actor_b"),
        )
        .agg(
            F.count_if(actor1 < actor2).alias("a_initiated"),
            F.count_if(actor1 > actor2).alias("b_initiated"),
            total("fatalities").alias("fatalities"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )


def match_watchlist_labels(names: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each distinct `actor1` that contains a watchlist pattern, with the matching `labels`.

    To avoid a cross join, each name is exploded into its substrings of every pattern length, and
    these are equi-joined to the patterns.
    """
    patterns = watchlist.groupBy("pattern").agg(F.collect_set("label").alias("labels"))
    pattern_lengths = watchlist.agg(F.collect_set(F.length("pattern"))).scalar()
    name, length = F.col("actor1"), F.col("length")
    starts = F.sequence(F.lit(1), F.length(name) - length + 1)
    ngrams = F.array_distinct(
        F.transform(starts, lambda start: F.substring(name, start, length))
    )
    substrings = (
        names.filter(name.isNotNull())
        .select(name)
        .distinct()
        .withColumn("lengths", pattern_lengths)
        .select(name, F.explode("lengths").alias("length"))
        .filter(length <= F.length(name))
        .select(name, F.explode(ngrams).alias("pattern"))
    )
    return (
        join_per_key(substrings, patterns, ["pattern"])
        .select(name, F.explode("labels").alias("label"))
        .groupBy(name)
        .agg(F.collect_set("label").alias("labels"))
    )


def watchlist_comparison(events: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Aggregate initiated events and their fatalities for every event date and watchlist label.

    Patterns are literal substrings. An event counts once per label, even if several patterns match.
    """
    daily_totals = (
        events.dropna(subset=["event_date", "data_id", "actor1"])
        .groupBy("actor1", "event_date")
        .agg(F.count("*").alias("n_events"), total("fatalities").alias("fatalities"))
    )
    matched = daily_totals.join(
        match_watchlist_labels(events, watchlist), "actor1"
    ).select("event_date", F.explode("labels").alias("label"), "n_events", "fatalities")
    date_label_grid = (
        watchlist.select("label")
        .distinct()
        .withColumn("days", distinct_days_array(events, "event_date"))
        .select(F.explode("days").alias("event_date"), "label")
    )
    return (
        matched.unionByName(date_label_grid, allowMissingColumns=True)
        .groupBy("event_date", "label")
        .agg(*totals("n_events", "fatalities"))
    )


def actor_groups(events: DataFrame) -> DataFrame:
    """Group actors into connected components, treating shared events as edges.

    Each group is named after the actor that sorts first. An isolated actor forms its own group.
    """
    # `least` and `greatest` skip nulls, so an actor that appears alone is paired with itself.
    pair_columns = [
        F.least("actor1", "actor2").alias("a"),
        F.greatest("actor1", "actor2").alias("b"),
    ]
    pairs = materialize(
        events.select(*pair_columns).filter(F.col("a").isNotNull()).distinct()
    )
    degrees = (
        pairs.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        .groupBy("node")
        .agg(F.count_if(F.col("a") != F.col("b")).alias("n_partners"))
    )
    members = connected_components(degrees, pairs)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    return join_per_key(members, groups, ["component"]).select(
        F.col("node").alias("actor"), "group_name", "group_size", "n_partners"
    )


def actor_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute actor PageRank over initiator-to-opponent edges weighted by event count.

    Each score is the sum of incoming edge contributions and a base score common to all actors,
    which covers teleportation and the mass redistributed from dangling nodes. The base score is
    tracked on a sentinel node, the null actor, so each iteration is one join and one aggregation
    with no separate job for a global sum.
    """
    edges = materialize(
        _filter_two_actor_events(events)
        .groupBy(F.col("actor1").alias("actor"), F.col("actor2").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    weight = F.col("weight")
    zero = F.lit(0).cast("long")
    endpoints = F.stack(
        F.lit(2), F.col("actor"), weight, zero, F.col("target"), zero, weight
    )
    actors = materialize(
        edges.select(endpoints.alias("actor", "out_weight", "in_weight"))
        .groupBy("actor")
        .agg(*totals("out_weight", "in_weight"))
    )
    n_actors = max(actors.count(), 1)

    sentinel = F.lit(None).cast("string")
    edge_links = join_per_key(edges, actors, ["actor"]).select(
        "actor", "target", (damping * weight / F.col("out_weight")).alias("share")
    )
    dangling_links = actors.filter(F.col("out_weight") == 0).select(
        "actor", sentinel.alias("target"), F.lit(damping / n_actors).alias("share")
    )
    # The base score propagates along every link too. A self-loop keeps the sentinel in the scores.
    links = materialize(
        edge_links.unionByName(dangling_links)
        .select(F.explode(F.array("actor", sentinel)).alias("actor"), "target", "share")
        .union(events.sparkSession.range(1).select(sentinel, sentinel, F.lit(0.0)))
        .groupBy("actor", "target")
        .agg(F.sum("share").alias("share"))
    )

    teleport = F.when(F.col("target").isNull(), (1 - damping) / n_actors).otherwise(0.0)
    updated_score = (F.sum(F.col("score") * F.col("share")) + teleport).alias("score")
    # Materialize, because Catalyst would plan a join on a constant key as a nested loop join.
    initial_scores = events.sparkSession.range(1).select(sentinel, F.lit(1 / n_actors))
    scores = materialize(initial_scores.toDF("actor", "score"))
    for iteration in range(1, iterations + 1):
        propagated = (
            join_per_key(links, scores, ["actor"]).groupBy("target").agg(updated_score)
        )
        scores = propagated.withColumnRenamed("target", "actor")
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            scores = materialize(scores)

    base_score = scores.filter(F.col("actor").isNull()).agg(F.sum("score")).scalar()
    score = F.coalesce("score", F.lit(0.0)) + base_score
    return actors.join(scores, "actor", "left").select(
        "actor", score.alias("score"), "out_weight", "in_weight"
    )
