"""Model examples: the seven take-off features and the arrival-delay label."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aloft.functions.clocks import clock_to_minutes
from aloft.functions.keys import DEFAULT_SEED, fold_of, is_train_side
from aloft.operators.cleaning import drop_cancelled
from aloft.schema import FEATURE_CLOCKS, FEATURE_COLUMNS, LABEL_COLUMN


def feature_value(name: str) -> Column:
    """A model feature as a double: null becomes 0, clocks become minutes after midnight."""
    c = F.coalesce(F.col(name), F.lit(0))
    if name in FEATURE_CLOCKS:
        c = clock_to_minutes(c)
    return c.cast("double")


def label_value(name: str = LABEL_COLUMN) -> Column:
    """The label as a double, 0 when missing."""
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def model_examples(flights: DataFrame, keep: tuple[str, ...] = ("flight_id",),
                   features: list[str] = FEATURE_COLUMNS, label: str | None = LABEL_COLUMN) -> DataFrame:
    """Flown flights as examples: ``keep`` columns, one double column per feature, and ``label``.

    Cancelled flights (cancelled 1) are dropped; a null cancelled counts as
    flown. Every null becomes 0 and the feature clocks become minutes. Diverted
    and repeated rows stay. All steps are narrow: no shuffle.
    """
    cols = [F.col(k) for k in keep] + [feature_value(f).alias(f) for f in features]
    if label is not None:
        cols.append(label_value(label).alias("label"))
    return drop_cancelled(flights).select(*cols)


def request_features(requests: DataFrame, keep: tuple[str, ...] = ("request_id",),
                     features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Take-off requests with the same null and clock treatment as the examples (no filter)."""
    return requests.select(*[F.col(k) for k in keep], *[feature_value(f).alias(f) for f in features])


def features_array(features: list[str] = FEATURE_COLUMNS) -> Column:
    """The feature columns packed into an ``array<double>`` in model order."""
    return F.array(*[F.col(f).cast("double") for f in features])


def assemble_features(df: DataFrame, features: list[str] = FEATURE_COLUMNS,
                      output: str = "features") -> DataFrame:
    """Pack the feature columns into an ML vector column (MLlib's input form)."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error").transform(df)


def labeled_examples(df: DataFrame, label: str = LABEL_COLUMN, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep only ``keep``, the assembled ``features`` and the target renamed to ``label``."""
    return df.select(*keep, "features", F.col(label).cast("double").alias("label"))


def prepare_training_examples(flights: DataFrame) -> DataFrame:
    """``flight_id``, ``features`` (array of the seven doubles) and ``label`` per flown flight."""
    ex = model_examples(flights)
    return ex.select("flight_id", features_array().alias("features"), "label")


def keyed_split(examples: DataFrame, key: str = "flight_id", train_share: float = 0.6,
                folds: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``is_train`` and ``fold`` (null on the test side) from md5 buckets of ``key``.

    The split is a pure function of the key, so it does not depend on
    partitioning, row order or how often a row is delivered, and needs no sort.
    """
    train = is_train_side(key, train_share, seed)
    return examples.withColumns({"is_train": train, "fold": F.when(train, fold_of(key, folds, seed))})


def random_split(df: DataFrame, weights: tuple[float, float] = (0.6, 0.4), seed: int = DEFAULT_SEED,
                 cache_train: bool = True) -> tuple[DataFrame, DataFrame]:
    """Seeded random split (Spark's ``randomSplit``); the training side is cached.

    The same data, partitioning and seed give the same split.
    """
    train, test = df.randomSplit(list(weights), seed)
    if cache_train:
        train = train.cache()
    return train, test


def sample_examples(df: DataFrame, fraction: float = 0.01, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (seeded, without replacement)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
