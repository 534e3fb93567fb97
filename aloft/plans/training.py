"""End-to-end training jobs: tune, refit, evaluate, save and score.

Two engines are offered:

- the exact path (:mod:`aloft.operators.linear`): one aggregate pass over the
  cached training side gives per-fold moments, from which all candidates on all
  folds are solved to optimum and the winner is refitted; one pass over the test
  side gives the metrics. Two passes in all, whatever the grid size.
- the MLlib path (:mod:`aloft.operators.mllib`): Spark's own estimator and
  ``CrossValidator`` with the usual cap of ten iterations per fit, whose models
  are saved and reloaded with MLlib's persistence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aloft.functions import metrics as M
from aloft.functions.keys import DEFAULT_SEED
from aloft.operators import boosted, examples, linear, mllib
from aloft.operators.linear import DEFAULT_GRID, Candidate, CrossValidation
from aloft.plans.workspace import new_folder
from aloft.schema import FEATURE_COLUMNS
from aloft.sources import lines, tables
from aloft.sources.text_files import numbered_lines, placed_lines, read_text

RIDGE = Candidate(0.01, True, 0.0)


@dataclass
class TrainingRun:
    """Result of :func:`train_and_evaluate`: the search, the refitted winner and the metrics row."""

    cross_validation: CrossValidation
    metrics: DataFrame
    train_rows: int


def train_and_evaluate(flights: DataFrame, grid: list[Candidate] = DEFAULT_GRID, folds: int = 3,
                       seed: int = DEFAULT_SEED, key: str = "flight_id") -> TrainingRun:
    """Tune the arrival-delay model by k-fold cross-validation and evaluate the winner on the test side.

    Examples are the flown flights (cancelled 0 or null) with nulls as 0 and
    clocks in minutes; diverted and repeated rows stay. The keyed split puts a
    row on the training side when its md5 bucket is below 60%, and in fold
    ``bucket mod folds``.
    """
    ex = examples.model_examples(flights, keep=(key,))
    return tune_and_test(examples.keyed_split(ex, key=key, folds=folds, seed=seed), grid)


def tune_and_test(split: DataFrame, grid: list[Candidate] = DEFAULT_GRID) -> TrainingRun:
    """Tune on the rows with ``is_train``, by their ``fold``, and evaluate the winner on the others.

    The training side is cached while the search reads it.
    """
    train = split.where("is_train").select(*FEATURE_COLUMNS, "label", "fold").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cv = linear.cross_validate_exact(train, grid)
    finally:
        train.unpersist()
    test = split.where(~F.col("is_train"))
    metrics = test.select("label", cv.best_fit.prediction().alias("prediction")).agg(
        *M.regression_metric_columns())
    return TrainingRun(cv, metrics, cv.best_fit.extra["n"])


def run_train_and_evaluate(spark: SparkSession, input_path: str, output_path: str,
                           grid: list[Candidate] = DEFAULT_GRID, folds: int = 3) -> DataFrame:
    """Entry point: read flight records at ``input_path``, tune and evaluate, write the metrics row.

    The metrics are written as Parquet to ``output_path``, which must not exist.
    Returns the written row.
    """
    run = train_and_evaluate(spark.read.parquet(input_path), grid, folds)
    run.metrics.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def train_and_evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship job over a data folder: 12 candidates, 3 folds, five hold-out metrics."""
    return run_train_and_evaluate(spark, tables.table_path(data_dir, "flight_records"),
                                  new_folder(spark, "train-and-evaluate"))


def natural_key_hash() -> F.Column:
    """A row key for raw text, which has no flight id: md5 of the natural flight key."""
    parts = ["year", "month", "day_of_month", "unique_carrier", "flight_num", "origin", "crs_dep_time"]
    return F.md5(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in parts]))


def train_and_evaluate_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job from raw on-time text: validate, parse, clean, tune, evaluate.

    Malformed lines are set aside (the strict parser would stop the job on
    them); valid lines are typed, keyed by their natural flight key (so repeated
    deliveries of a line fall on the same side of the split), tuned over the
    12 candidates on 3 folds and evaluated on the test side.
    """
    raw = tables.ontime_lines(spark, data_dir)
    parsed = lines.parse_valid_lines(raw).withColumn("row_key", natural_key_hash())
    run = train_and_evaluate(parsed, key="row_key")
    best = run.cross_validation.grid[run.cross_validation.best_index]
    return run.metrics.select(
        F.lit(run.train_rows).cast("bigint").alias("train_rows"),
        F.lit(best.reg_param).alias("reg_param"), F.lit(best.fit_intercept).alias("fit_intercept"),
        F.lit(best.elastic_net_param).alias("elastic_net_param"), "*")


def train_from_text(spark: SparkSession, input_path: str, output_path: str, landed_path: str,
                    grid: list[Candidate] = DEFAULT_GRID, folds: int = 3) -> DataFrame:
    """The whole job from on-time text files at ``input_path``: land, tune, evaluate, write the metrics row.

    Typed flights and malformed lines (with their reason) land under
    ``landed_path``. Sides and folds come from a hash of the line's text, so
    file names and the order of lines do not matter. Neither output path may exist.
    """
    with numbered_lines(placed_lines(read_text(spark, input_path))) as raw:
        dealt = examples.keyed_split(raw, key="line", folds=folds)
        rows = lines.landing_rows(dealt, keep=("source_file", "line_no", "is_train", "fold"))
        rows.write.partitionBy("outcome").mode("errorifexists").parquet(landed_path)
    flights = spark.read.schema(rows.schema).parquet(landed_path).where(F.col("outcome") == "flights")
    run = tune_and_test(examples.model_examples(flights, keep=("is_train", "fold")), grid)
    run.metrics.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def score_with_search(spark: SparkSession, model_path: str, requests_path: str, output_path: str) -> DataFrame:
    """Score the take-off requests at ``requests_path`` with the best model of a saved search.

    Writes ``request_id`` and ``prediction`` to ``output_path``, which must not exist, and returns them.
    """
    requests = examples.request_features(spark.read.parquet(requests_path))
    scored = linear.load_best(spark, model_path).transform(requests).select("request_id", "prediction")
    scored.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def score_with_tuned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune on the flight records and save the search; then score all requests from the saved folder alone."""
    out = new_folder(spark, "tuned-search")
    search = train_and_evaluate(tables.flight_records(spark, data_dir)).cross_validation
    linear.save_search(search, spark, f"{out}/search")
    return score_with_search(spark, f"{out}/search", tables.table_path(data_dir, "departures"), f"{out}/predictions")


def backtest(flights: DataFrame, candidate: Candidate = RIDGE) -> DataFrame:
    """Error of a model retrained every month on all earlier months, for each month but the first.

    One pass gives each month's moments; the model of a month comes from the
    merged moments of those before it. A second pass scores every flight with
    its month's model.
    """
    spark = flights.sparkSession
    ex = examples.model_examples(flights, keep=("year", "month"))
    names = [*FEATURE_COLUMNS, "label"]
    months = linear.moments_frame(ex, names, ["year", "month"]).orderBy("year", "month").collect()  # one row per month
    fits, past = [], None
    for row in months:
        if past is not None:
            fit = linear.fit_from_moments(past, candidate)
            fits.append((row.year, row.month, past.n, float(fit.intercept), [float(w) for w in fit.coefficients]))
        now = linear.Moments.from_row(row, names)
        past = now if past is None else past.merge(now)
    models = spark.createDataFrame(fits, "year int, month int, train_rows long, intercept double, weights array<double>")
    prediction = F.col("intercept")
    for i, name in enumerate(FEATURE_COLUMNS):
        prediction = prediction + F.col("weights")[i] * F.col(name)
    error = prediction - F.col("label")
    scored = ex.join(F.broadcast(models), ["year", "month"]).select("year", "month", "train_rows", error.alias("error"))
    return scored.groupBy("year", "month").agg(
        F.first("train_rows").alias("train_rows"), F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"), F.avg(F.abs("error")).alias("mae"),
        F.avg("error").alias("mean_error"))


def backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a ridge model retrained every month would have done on the month that followed."""
    return backtest(tables.flight_records(spark, data_dir))


# --- MLlib path ---------------------------------------------------------------

def assembled_split(flights: DataFrame, keep: tuple[str, ...] = ("flight_id",)) -> DataFrame:
    """Keyed-split examples with the seven features assembled into an ML vector."""
    ex = examples.keyed_split(examples.model_examples(flights, keep=keep))
    return examples.assemble_features(ex)


def cross_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """MLlib cross-validation of the 12 candidates, ten iterations per fit, on the keyed folds."""
    data = assembled_split(tables.flight_records(spark, data_dir))
    train = data.where("is_train").select("features", "label", "fold").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cv_model = mllib.cross_validate(train, fold_col="fold")
    finally:
        train.unpersist()
    return cv_scores_frame(spark, cv_model)


def cv_scores_frame(spark: SparkSession, cv_model) -> DataFrame:
    """One row per candidate of an MLlib cross-validation: settings, mean RMSE and the winner."""
    maps = cv_model.getEstimatorParamMaps()
    best = min(range(len(maps)), key=lambda i: (cv_model.avgMetrics[i], i))
    rows = []
    for i, pm in enumerate(maps):
        vals = {p.name: v for p, v in pm.items()}
        rows.append((float(vals["regParam"]), bool(vals["fitIntercept"]), float(vals["elasticNetParam"]),
                     float(cv_model.avgMetrics[i]), i == best))
    schema = T.StructType([
        T.StructField("reg_param", T.DoubleType()), T.StructField("fit_intercept", T.BooleanType()),
        T.StructField("elastic_net_param", T.DoubleType()), T.StructField("avg_rmse", T.DoubleType()),
        T.StructField("is_best", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees against the tuned linear model: settings, cross-validation RMSE and errors on the same test side."""
    data = assembled_split(tables.flight_records(spark, data_dir))
    train = data.where("is_train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        search = linear.cross_validate_exact(train)
        trees = boosted.tune(train, search)
    finally:
        train.unpersist()
    test = trees.transform(data.where(~F.col("is_train")), "boosted_trees").withColumn("linear", search.best_fit.prediction())
    settings = {"linear": (0, 0, search.avg_rmse[search.best_index]), "boosted_trees": (trees.depth, trees.n_trees, trees.avg_rmse)}
    pairs = [F.struct(F.lit(name).alias("model"), F.lit(depth).alias("depth"), F.lit(n).alias("trees"), F.lit(float(rmse)).alias("avg_rmse"),
                      F.col(name).alias("prediction")) for name, (depth, n, rmse) in settings.items()]
    scored = test.select("label", F.inline(F.array(*pairs)))
    return scored.groupBy("model", "depth", "trees", "avg_rmse").agg(
        F.count(F.lit(1)).alias("test_rows"), M.rmse().alias("rmse"), M.mae().alias("mae"), M.r2().alias("r2"))


def fit_elastic_net_capped(spark: SparkSession, data_dir: str, max_iter: int = mllib.DEFAULT_MAX_ITER) -> DataFrame:
    """MLlib fits of the L1 candidates (elastic net and lasso) stopped after ``max_iter`` iterations."""
    data = assembled_split(tables.flight_records(spark, data_dir))
    train = data.where("is_train").select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        for cand in [c for c in DEFAULT_GRID if c.elastic_net_param > 0]:
            model = mllib.fit_linear(train, cand.reg_param, cand.elastic_net_param, cand.fit_intercept, max_iter)
            summ = model.summary
            terms = [("intercept", float(model.intercept))] + list(
                zip(FEATURE_COLUMNS, [float(w) for w in model.coefficients]))
            for term, coef in terms:
                rows.append((cand.reg_param, cand.fit_intercept, cand.elastic_net_param, term, coef,
                             float(summ.rootMeanSquaredError), int(summ.totalIterations)))
    finally:
        train.unpersist()
    schema = T.StructType([
        T.StructField("reg_param", T.DoubleType()), T.StructField("fit_intercept", T.BooleanType()),
        T.StructField("elastic_net_param", T.DoubleType()), T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()), T.StructField("train_rmse", T.DoubleType()),
        T.StructField("iterations", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def tune_and_save_model(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """MLlib cross-validation of the 12 candidates, saved (search and best model) to a new folder.

    Returns the candidates' scores with the folder they were saved to.
    """
    path = path or new_folder(spark, "tuned-model")
    data = assembled_split(tables.flight_records(spark, data_dir))
    train = data.where("is_train").select("features", "label", "fold").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cv_model = mllib.cross_validate(train, fold_col="fold")
    finally:
        train.unpersist()
    mllib.save_model(cv_model, path)
    return cv_scores_frame(spark, cv_model).withColumn("model_path", F.lit(path))


def fit_ridge_mllib(train: DataFrame) -> LinearRegressionModel:
    """The ridge model with MLlib's normal-equation solver (one pass, exact)."""
    return mllib.fit_linear(train, RIDGE.reg_param, RIDGE.elastic_net_param, RIDGE.fit_intercept,
                            solver="normal")


def save_ridge_model(spark: SparkSession, data_dir: str, path: str, training: str = "train_side") -> None:
    """Fit the ridge model and save it to ``path`` (which must not exist).

    ``training='train_side'`` fits on the keyed training side, ``'all'`` on all flown flights.
    """
    data = assembled_split(tables.flight_records(spark, data_dir))
    if training == "train_side":
        data = data.where("is_train")
    model = fit_ridge_mllib(data.select("features", "label"))
    mllib.save_model(model, path)


def score_test_side(spark: SparkSession, model_path: str, flights_path: str, output_path: str) -> DataFrame:
    """Score the keyed test side of the flights at ``flights_path`` with a saved ridge model.

    Writes ``flight_id`` and ``prediction`` to ``output_path``, which must not exist, and returns them.
    """
    test = assembled_split(spark.read.parquet(flights_path)).where(~F.col("is_train"))
    scored = mllib.load_model(model_path).transform(test.select("flight_id", "features"))
    scored.select("flight_id", "prediction").write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ridge model, score the test side from the saved folder alone, and check it against the model before saving."""
    out = new_folder(spark, "ridge-model")
    data = assembled_split(tables.flight_records(spark, data_dir))
    model = fit_ridge_mllib(data.where("is_train").select("features", "label"))
    mllib.save_model(model, f"{out}/model")
    after = score_test_side(spark, f"{out}/model", tables.table_path(data_dir, "flight_records"), f"{out}/predictions")
    before = model.transform(data.where(~F.col("is_train"))).select("flight_id", F.col("prediction").alias("before"))
    return after.join(before, "flight_id").select("flight_id", "prediction", (F.col("prediction") == F.col("before")).alias("same"))


def score_requests(model: LinearRegressionModel, requests: DataFrame,
                   keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Predict arrival delay for take-off requests (nulls as 0, clocks in minutes)."""
    feats = examples.assemble_features(examples.request_features(requests, keep=keep))
    return model.transform(feats).select(*keep, "prediction")


def score_with_ridge(spark: SparkSession, model_path: str, requests_path: str, output_path: str) -> DataFrame:
    """Score the take-off requests at ``requests_path`` with a saved ridge model.

    Writes ``request_id`` and ``prediction`` to ``output_path``, which must not exist, and returns them.
    """
    scored = score_requests(mllib.load_model(model_path), spark.read.parquet(requests_path))
    scored.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ridge model fitted on all flown flights; then score all requests from the saved folder alone."""
    out = new_folder(spark, "ridge-model-all")
    save_ridge_model(spark, data_dir, f"{out}/model", training="all")
    return score_with_ridge(spark, f"{out}/model", tables.table_path(data_dir, "departures"), f"{out}/predictions")
