"""Jobs that fit, tune, compare, persist and evaluate ALS factor models."""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.config import source_tag
from reelrank.operators import catalog, evaluate, lists, model, scoring
from reelrank.plans.common import Inputs, content_version, lake, log, output
from reelrank.sources.releases import Release


def _train(src: Inputs) -> DataFrame:
    return src.part("train").select("user_id", "movie_id", "rating")


def _run_dir(name: str, data_dir: str) -> str:
    return f"{name}/{source_tag(data_dir)}"


def _report_name(src: Inputs) -> str:
    """The tuning report's place, which changes with the content of the raw ratings it was computed from."""
    return f"{_run_dir('tuning_report', src.data_dir)}/{content_version(src.raw_ratings)}"


@contextmanager
def _training_rows(train: DataFrame):
    """Training ratings with ALS-ready ids and the map back to the stored ids.

    The rows are persisted for the job: the id-range check materialises them
    once and every fit reuses them. They are released when the job ends;
    nothing a job returns reads them.
    """
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ids = model.IdMap.for_ratings(cached)
        yield ids.encode(cached), ids
    finally:
        cached.unpersist()


def _scored_rows(src: Inputs, job: str, rows: DataFrame) -> DataFrame:
    """Ratings that every fit of a job is scored on, written once instead of cleaned for each."""
    return lake(src.spark).write(rows.select("user_id", "movie_id", "rating"), f"{_run_dir(job, src.data_dir)}_scored")


def _save(fitted, ids: model.IdMap, path: str) -> None:
    model.save(fitted, path)
    ids.save(f"{path}_ids")


def fit_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rank 10, regularisation 0.1, 10 iterations on the training split; save it; return its factors."""
    src = Inputs(spark, data_dir)
    with _training_rows(_train(src)) as (train, ids):
        fitted = model.fit(train, 10, 0.1, 10)
        _save(fitted, ids, lake(spark).path(_run_dir("models/factor_model", data_dir)))
    return ids.decode_factors(model.factor_table(fitted))


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fitted model twice to one place, reload it, and pair predictions before and after."""
    src = Inputs(spark, data_dir)
    with _training_rows(_train(src)) as (train, ids):
        fitted = model.fit(train, 10, 0.1, 10)
    path = lake(spark).path(_run_dir("models/save_and_reload", data_dir))
    _save(fitted, ids, path)
    _save(fitted, ids, path)
    reloaded, reloaded_ids = model.load(path), model.IdMap.load(spark, f"{path}_ids")
    test = src.part("test").select("user_id", "movie_id")
    before = ids.decode(model.predict(fitted, ids.encode(test)))
    after = reloaded_ids.decode(model.predict(reloaded, reloaded_ids.encode(test)))
    return before.select("user_id", "movie_id", F.col("prediction").alias("prediction_before")).join(
        after.select("user_id", "movie_id", F.col("prediction").alias("prediction_after")), ["user_id", "movie_id"], "full"
    )


@dataclass
class Contest:
    """Two models' errors on the newest ratings, and the vectors of the better one."""

    clean: DataFrame
    winner: str
    members: DataFrame
    movies: DataFrame
    errors: DataFrame


def retrained_against_stored(spark: SparkSession, data_dir: str, test_seconds: int = 7 * 86_400) -> Contest:
    """Refit on all but the newest week of ratings, save the model, and compare it with the stored one on that week.

    Both models score the same pairs: ratings of that week whose member and
    movie both models know. The stored model wins a tie, and when there is
    nothing to score.
    """
    src, store = Inputs(spark, data_dir), lake(spark)
    run = _run_dir("promotion", data_dir)
    clean = store.write(src.clean(), f"{run}/clean_ratings")
    latest = clean.agg(F.max("rated_epoch")).first()[0]
    newest = F.coalesce(F.col("rated_epoch") > F.lit(latest).cast("bigint") - test_seconds, F.lit(False))
    with _training_rows(clean.where(~newest).select("user_id", "movie_id", "rating")) as (train, ids):
        fitted = model.fit(train, 10, 0.1, 10)
        _save(fitted, ids, store.path(f"{run}/model"))
    factors = store.write(ids.decode_factors(model.factor_table(fitted)), f"{run}/factors")

    version = F.lit(f"retrained-{latest}").alias("model_version")
    vectors = {
        "stored": (src.table("member_vectors"), src.table("movie_vectors")),
        "retrained": tuple(
            factors.where(F.col("side") == side).select(F.col("id").alias(key), version, "features")
            for side, key in (("user", "user_id"), ("movie", "movie_id"))
        ),
    }
    pairs = clean.where(newest).select("user_id", "movie_id", "rating")
    for name, (members, movies) in vectors.items():
        pairs = scoring.predict_pairs(pairs, members, movies).withColumnRenamed("prediction", name)
    error = {name: F.sqrt(F.avg(F.pow(F.col("rating") - F.col(name), 2))).alias(name) for name in vectors}
    scored = pairs.agg(*error.values(), F.count(F.lit(1)).alias("n")).first()
    better = scored["n"] > 0 and scored["retrained"] < scored["stored"]
    winner = "retrained" if better else "stored"
    log.info("chose the %s model: rmse %s stored, %s retrained over %d ratings", winner, scored["stored"], scored["retrained"], scored["n"])
    rows = [(name, scored[name], scored["n"], name == winner) for name in vectors]
    errors = spark.createDataFrame(rows, "model STRING, rmse DOUBLE, scored_rows BIGINT, promoted BOOLEAN")
    return Contest(clean, winner, *vectors[winner], errors)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model and publish the better of the stored and the new one, with both errors as the result.

    The winner's two vector tables are released together, in the layout of
    the stored model's; list jobs use them when ``spark.reelrank.model.promoted`` is set.
    """
    contest = retrained_against_stored(spark, data_dir)
    release = Release(lake(spark), output("promoted_model", data_dir))
    release.write(contest.members, "member_vectors")
    release.write(contest.movies, "movie_vectors")
    release.commit(contest.winner)
    return contest.errors


def cross_validate_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-fold cross-validation over the main grid; the winner is refitted on all training rows and saved."""
    src = Inputs(spark, data_dir)
    with _training_rows(_train(src)) as (train, ids):
        results, best = model.cross_validate(train, model.MAIN_GRID, folds=2, parallelism=2)
        _save(best, ids, lake(spark).path(_run_dir("models/cross_validated", data_dir)))
    return results


def holdout_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each main-grid config on the 60% training split, score on the 20% validation split."""
    src = Inputs(spark, data_dir)
    with _training_rows(src.part("train", 60, 80).select("user_id", "movie_id", "rating")) as (train, ids):
        validation = _scored_rows(src, "holdout_search", src.part("validation", 60, 80))
        results, _ = model.holdout_search(train, ids.encode(validation), model.MAIN_GRID)
    return results


def tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold cross-validation over the wide grid, with the winner's test RMSE after a refit."""
    src = Inputs(spark, data_dir)
    with _training_rows(_train(src)) as (train, ids):
        results, best = model.cross_validate(train, model.WIDE_GRID, folds=3, parallelism=4)
        test_rmse = evaluate.error_row(model.predict(best, ids.encode(src.part("test")))).select("rmse").scalar()
        report = results.withColumn("test_rmse", F.when(F.col("is_best"), test_rmse))
        return lake(spark).write(report, _report_name(src))


def param_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of cross-validated RMSE per tuning-parameter value, from the tuning report."""
    store = lake(spark)
    name = _report_name(Inputs(spark, data_dir))
    report = store.read(name) if store.exists(name) else tuning_report(spark, data_dir)
    return model.param_sensitivity(report)


def compare_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE and MAE, fit time and top-ten list diversity of each main-grid config."""
    src = Inputs(spark, data_dir)
    with _training_rows(_train(src)) as (train, ids):
        test = ids.encode(_scored_rows(src, "compare_configs", src.part("test")))
        rows = []
        for point in model.grid_points(model.MAIN_GRID):
            fitted, seconds = model.timed_fit(train, point)
            errors = evaluate.error_row(model.predict(fitted, test))
            top = ids.decode(model.top_k_entries(fitted, 10))
            diversity = evaluate.mean_diversity(evaluate.genre_profile(top, src.movies, 10))
            rows.append(
                errors.select(
                    F.lit(point["rank"]).cast("int").alias("rank"),
                    F.lit(float(point["reg_param"])).alias("reg_param"),
                    F.lit(point["max_iter"]).cast("int").alias("max_iter"),
                    "rmse",
                    "mae",
                    F.lit(seconds).alias("fit_seconds"),
                    diversity.select("diversity").scalar().alias("diversity"),
                )
            )
        out = rows[0]
        for row in rows[1:]:
            out = out.unionByName(row)
        return lake(spark).write(out, _run_dir("compare_configs", data_dir))


def train_and_recommend_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, split 80/20, tune by two-fold cross-validation, save the winner, write top-ten lists."""
    src = Inputs(spark, data_dir)
    store = lake(spark)
    run = _run_dir("cv_pipeline", data_dir)
    clean = store.write(src.clean(), f"{run}/clean_ratings")
    store.write(catalog.movies_with_year(src.movies), f"{run}/movies_with_year")
    parts = store.write_parts(
        clean.withColumn("split", F.when(model.split_bucket() < 80, "train").otherwise("test")), f"{run}/split", "split", ["train", "test"]
    )
    test = parts["test"]
    with _training_rows(parts["train"].select("user_id", "movie_id", "rating")) as (train, ids):
        results, best = model.cross_validate(train, model.MAIN_GRID, folds=2, parallelism=2)
    _save(best, ids, store.path(f"{run}/model"))
    winner = results.where("is_best").first()
    scored = evaluate.error_row(model.predict(best, ids.encode(test))).first()
    log.info(
        "winner rank=%d reg_param=%s max_iter=%d mean_rmse=%.6f; test rmse=%s over %d scored rows",
        winner["rank"], winner["reg_param"], winner["max_iter"], winner["mean_rmse"], scored["rmse"], scored["scored_rows"],
    )
    if ids.identity:
        nested = best.recommendForAllUsers(10).select(
            F.col("user_id").cast("bigint").alias("user_id"),
            F.transform(
                "recommendations",
                lambda r: F.struct(r["movie_id"].cast("bigint").alias("movie_id"), r["rating"].cast("float").alias("score")),
            ).alias("recommendations"),
        )
    else:
        nested = lists.nest_entries(ids.decode(model.top_k_entries(best, 10)))
    return store.write(nested, f"{run}/recommendations")


def train_and_evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 60/20/20, choose the holdout config on validation, fit on train, report five test metrics."""
    src = Inputs(spark, data_dir)
    store = lake(spark)
    run = _run_dir("holdout_pipeline", data_dir)
    parts = store.write_parts(src.split(60, 80), f"{run}/split", "split", ["train", "validation", "test"])
    with _training_rows(parts["train"].select("user_id", "movie_id", "rating")) as (train, ids):
        results, models = model.holdout_search(train, ids.encode(parts["validation"]), model.HOLDOUT_GRID)
    # Refitting the RMSE winner on the training rows with the same seed gives the same
    # factors, so the model already fitted for that grid point is reused.
    chosen = [r["best_rmse"] for r in results.orderBy("rank", "reg_param", "max_iter").collect()].index(True)
    fitted = models[chosen]
    _save(fitted, ids, store.path(f"{run}/model"))
    test = parts["test"]
    predictions = model.predict(fitted, ids.encode(test.select("user_id", "movie_id", "rating")))
    entries = store.write(ids.decode(model.top_k_entries(fitted, 10)), f"{run}/lists")
    return store.write(evaluate.report(predictions, entries, test, src.movies, 10), f"{run}/metrics")


def implicit_feedback_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit ALS against implicit-preference ALS at each tuned alpha, on top-ten ranking quality.

    Alpha weighs the confidence of an observed rating and only matters with
    implicit feedback. Every configuration (rank 10, regularisation 0.1, 10
    iterations) is fitted on the training split; its top-ten lists for all
    trained members are scored against the test ratings of at least 4.0 with
    precision@10 and recall@10, and its coverage of test members is reported.
    """
    src = Inputs(spark, data_dir)
    test = _scored_rows(src, "implicit_feedback_model", src.part("test"))
    configs = [("explicit", None)] + [("implicit", a) for a in model.WIDE_ALPHAS]
    rows = []
    with _training_rows(_train(src)) as (train, ids):
        for feedback, alpha in configs:
            fitted = model.fit(train, 10, 0.1, 10, implicit=feedback == "implicit", alpha=alpha or 1.0)
            top = ids.decode(model.top_k_entries(fitted, 10))
            precision = evaluate.precision_at_k(top, test, 10).select("precision_at_k").scalar()
            coverage = evaluate.user_coverage(top, test).select("test_user_coverage").scalar()
            rows.append(
                evaluate.recall_at_k(top, test, 10).select(
                    F.lit(feedback).alias("feedback"),
                    F.lit(alpha).cast("double").alias("alpha"),
                    precision.alias("precision_at_k"),
                    "recall_at_k",
                    coverage.alias("test_user_coverage"),
                )
            )
        out = rows[0]
        for row in rows[1:]:
            out = out.unionByName(row)
        return lake(spark).write(out, _run_dir("implicit_feedback_model", data_dir))
