"""Models trained on viewing history: recommendations, completion, lapse and segments. None trains past its cutoff."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.defaults import TRAINING_CUTOFF
from viewledger.functions.items import item_key
from viewledger.functions.times import calendar_months_between, wall_clock
from viewledger.functions.totals import row_count
from viewledger.model import MOVIE
from viewledger.operators.changes import top_per_key, union_all
from viewledger.operators.joins import join_summary
from viewledger.operators.lineage import materialize
from viewledger.operators.ordered import running_count, scan
from viewledger.plans.audience import title_audiences
from viewledger.plans.catalog import items, with_title
from viewledger.plans.engagement import MEASURES, with_measures
from viewledger.session import task_rows
from viewledger.sources.database import Database

# Implicit-feedback ALS (Hu, Koren and Volinsky, 2008). A watched title has five times the weight of an unwatched one.
ALS_PARAMS = {
    "rank": 8,
    "alpha": 4.0,
    "regParam": 0.5,
    "maxIter": 8,
    "implicitPrefs": True,
    "seed": 1,
}
# Maximum number of titles whose factors are sent to the tasks at once. Larger catalogs are scored in multiple blocks.
TITLES_PER_BLOCK = 100_000
# Pseudo-count that shrinks group rates toward the overall rate, limiting the influence of small groups.
RATE_SHRINKAGE = 8
SEGMENT_RESTARTS = 10


def recommend_titles(
    spark: SparkSession, source: str, cutoff: date = TRAINING_CUTOFF, length: int = 10
) -> DataFrame:
    """Recommend active titles that a profile has not watched, using ALS trained on all viewing before the cutoff.

    The score is the dot product of the title and profile factors. Every candidate is scored for every profile.
    """
    db = Database(spark, source)
    history = db.table("consumption").filter(F.col("recorded_at") < wall_clock(cutoff))
    watched = materialize(title_audiences(with_title(db, history)))
    viewers = _index_ids(watched, "member", "user")
    titles = _index_ids(watched, "set_id", "item")
    ratings = materialize(
        watched.join(viewers, "member")
        .join(titles, "set_id")
        .withColumn("rating", F.lit(1.0))
    )
    scored = [db.read_folders("profile_id bigint, title_id bigint, score double", [])]
    if num_ratings := ratings.count():
        num_blocks = min(
            num_ratings // task_rows(spark) + 1,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        model = ALS(**ALS_PARAMS).setNumBlocks(num_blocks).fit(ratings)
        seen = ratings.groupBy("member", F.col("user").alias("id")).agg(
            F.collect_list("set_id").alias("seen")
        )
        user_factors = seen.join(model.userFactors, "id").select(
            "member", "features", "seen"
        )
        active_titles = titles.join(
            db.table("titles").filter("active").selectExpr("id AS set_id"), "set_id"
        )
        candidates = materialize(
            active_titles.join(model.itemFactors.toDF("item", "features"), "item")
        )
        for block_start in range(1, titles.count() + 1, TITLES_PER_BLOCK):
            block = candidates.filter(
                F.col("item").between(block_start, block_start + TITLES_PER_BLOCK - 1)
            )
            scored.append(
                _top_unseen_titles(
                    user_factors, block.toArrow().sort_by("set_id"), length
                )
            )
    ranked = top_per_key(
        union_all(scored),
        ["profile_id"],
        [F.desc("score"), "title_id"],
        length,
        "list_rank",
    )
    return ranked.select("profile_id", "list_rank", "title_id", "score")


def _index_ids(df: DataFrame, id_column: str, index_column: str) -> DataFrame:
    """Map each distinct id to a consecutive index, since ALS requires ids within the integer range."""
    return materialize(
        scan(
            df.select(id_column).distinct(),
            [],
            [id_column],
            {index_column: running_count()},
        )
    )


def _top_unseen_titles(
    user_factors: DataFrame, titles: pa.Table, top_k: int
) -> DataFrame:
    """Return each profile's ``top_k`` highest-scoring ``titles``, excluding those it has already watched."""
    title_ids = titles["set_id"].to_numpy()
    item_factors = np.array(titles["features"].to_pylist()).reshape(
        len(title_ids), ALS_PARAMS["rank"]
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for profile_id, user_vector, seen_ids in zip(
                *(column.to_numpy(False) for column in batch.columns)
            ):
                scores = item_factors @ user_vector
                num_candidates = min(top_k + len(seen_ids), len(title_ids))
                top_indices = np.argpartition(-scores, num_candidates - 1)[
                    :num_candidates
                ]
                top_indices = top_indices[np.argsort(-scores[top_indices])]
                top_indices = top_indices[~np.isin(title_ids[top_indices], seen_ids)][
                    :top_k
                ]
                results.append(
                    (
                        np.full(len(top_indices), profile_id),
                        title_ids[top_indices],
                        scores[top_indices],
                    )
                )
            yield pa.record_batch(
                [np.concatenate(part) for part in zip(*results)],
                ["profile_id", "title_id", "score"],
            )

    return user_factors.mapInArrow(
        score_batches, "profile_id bigint, title_id bigint, score double"
    )


def _feature_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(
        F.array(*(F.zeroifnull(feature.cast("double")) for feature in features))
    )


def _with_probability(
    train_df: DataFrame, scoring_df: DataFrame, label: str, features: Sequence[Column]
) -> DataFrame:
    """Add the label's ``probability`` by logistic regression, or its smoothed base rate if a class is missing."""
    examples = materialize(
        train_df.select(_feature_vector(features), F.col(label).cast("double")).toDF(
            "features", "label"
        )
    )
    num_examples, num_positive = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positive in (0, num_examples):
        return scoring_df.withColumn(
            "probability", F.lit((num_positive + 1) / (num_examples + 2))
        )
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(examples)
    scored = model.transform(
        scoring_df.withColumn("features", _feature_vector(features))
    )
    return scored.withColumn("probability", vector_to_array("probability")[1])


def predict_completion(
    spark: SparkSession, source: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the completion probability of each session started on or after ``cutoff``.

    The features are the item's kind and duration, and the historical completion rates of the profile, title and
    item. Training sessions use leave-one-out rates to avoid target leakage.
    """
    db = Database(spark, source)
    is_past = F.col("started_at") < wall_clock(cutoff)
    item_cols = ["item_kind", "item_id"]
    sessions = db.table("play_sessions").select(
        "id", "profile_id", "completed", is_past.alias("past"), *item_key()
    )
    sessions = materialize(
        sessions.join(
            items(db).select(*item_cols, "title_id", "duration_seconds"),
            item_cols,
            "left",
        )
    )
    train_df = sessions.filter("past")
    label = F.col("completed").cast("int")
    in_training = F.col("past").cast("int")
    base_rate = train_df.agg(F.avg(label)).first()[0] or 0.0
    features = [
        F.col("item_kind") == MOVIE,
        F.log1p(F.greatest("duration_seconds", F.lit(0))),
    ]
    for name, key in {
        "profile": ["profile_id"],
        "title": ["title_id"],
        "item": item_cols,
    }.items():
        history = train_df.groupBy(*key).agg(
            row_count(f"{name}_started"), F.sum(label).alias(f"{name}_finished")
        )
        sessions = join_summary(sessions, history, key, "left")
        started = F.col(f"{name}_started") - in_training
        finished = F.col(f"{name}_finished") - in_training * label
        features.append((finished - started * base_rate) / (started + RATE_SHRINKAGE))
    scored = _with_probability(
        sessions.filter("past"), sessions.filter(~F.col("past")), "completed", features
    )
    return scored.select(F.col("id").alias("session_id"), "completed", "probability")


def predict_lapse(
    spark: SparkSession,
    source: str,
    cutoff: date = TRAINING_CUTOFF,
    training_months: int | None = None,
) -> DataFrame:
    """Predict which accounts will watch nothing in the month starting at ``cutoff``, and include the actual outcome.

    The model is trained on snapshots taken at the start of every earlier month in the ledger, or only the last
    ``training_months`` months if given.
    """
    db = Database(spark, source)
    profile_accounts = db.lookup("viewer_profiles", "subscriber_id")
    active_days = (
        db.table("consumption")
        .select("profile_id", F.col("recorded_at").cast("date").alias("day"))
        .distinct()
        .join(profile_accounts, "profile_id")
    )
    if training_months is None:
        history_months = calendar_months_between(
            F.min("recorded_at").cast("date"), F.lit(cutoff)
        )
        training_months = max(
            db.table("consumption").agg(history_months).first()[0] or 0, 0
        )
    snapshot_date = F.add_months(F.lit(cutoff), -F.col("months_back"))
    days_ago = F.datediff(snapshot_date, "day")
    days_before_snapshot = F.when(days_ago > 0, days_ago)
    lookback_days = (30, 90, 180)
    snapshots = materialize(
        active_days.withColumn(
            "months_back", F.explode(F.lit(list(range(training_months + 1))))
        )
        .groupBy("subscriber_id", "months_back")
        .agg(
            F.min(days_before_snapshot).alias("idle_days"),
            F.max(days_before_snapshot).alias("tenure_days"),
            F.count(days_before_snapshot).alias("active_days"),
            *(
                F.count_if(days_before_snapshot <= days).alias(f"active_in_{days}")
                for days in lookback_days
            ),
            (
                F.count_if(
                    (days_ago <= 0) & (F.col("day") < F.add_months(snapshot_date, 1))
                )
                == 0
            ).alias("lapsed"),
        )
        .filter(F.col("active_days") > 0)
    )
    features = [
        F.log1p(name)
        for name in snapshots.drop("subscriber_id", "months_back", "lapsed").columns
    ]
    is_current = F.col("months_back") == 0
    scored = _with_probability(
        snapshots.filter(~is_current), snapshots.filter(is_current), "lapsed", features
    )
    return scored.select("subscriber_id", "lapsed", "probability")


def engagement_segments(
    spark: SparkSession, source: str, segments: int = 5
) -> DataFrame:
    """Segment profiles by k-means on standardised log measures, numbering segments by ascending mean watch time."""
    db = Database(spark, source)
    profiles = materialize(with_measures(db, db.lookup("viewer_profiles")))
    log_measures = [F.log1p(F.greatest(measure, F.lit(0))) for measure in MEASURES]
    stddevs = profiles.agg(*map(F.stddev_pop, log_measures)).first()
    # Distances are translation invariant, so the features need not be centred.
    scaled_features = [
        measure / stddev if stddev else F.lit(0)
        for measure, stddev in zip(log_measures, stddevs)
    ]
    features_df = profiles.withColumn("features", _feature_vector(scaled_features))
    points = materialize(features_df.groupBy("features").count().orderBy("features"))
    num_clusters = min(segments, points.count())
    if num_clusters < 2:
        return profiles.withColumn("segment", F.lit(1))
    clustered = _fit_nonempty_clusters(points, num_clusters).transform(features_df)
    means = (
        clustered.groupBy("prediction")
        .agg(F.avg("total_seconds").alias("mean"))
        .collect()
    )
    sorted_clusters = sorted(
        means, key=lambda cluster: (cluster.mean, cluster.prediction)
    )
    segment = F.array_position(
        F.lit([row.prediction for row in sorted_clusters]), F.col("prediction")
    )
    return clustered.select(*profiles.columns, segment.cast("int").alias("segment"))


def _fit_nonempty_clusters(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying up to ``SEGMENT_RESTARTS`` times while any cluster is empty.

    With very few points, k-means|| initialisation can pick too few centres, so retries use random initialisation.
    """
    for seed in range(1 + SEGMENT_RESTARTS):
        init_mode = "random" if seed else "k-means||"
        model = KMeans(
            k=num_clusters,
            weightCol="count",
            seed=seed,
            initMode=init_mode,
            maxIter=60,
            tol=0.005,
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model
