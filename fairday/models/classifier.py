"""Classifier that recommends a category (indoor, outdoor or relax) from a day's weather."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import pandas as pd
from pyspark.ml import Model
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.config import CATEGORIES, DAY_KEY, MEASURES, PROBABILITY_COLUMNS
from fairday.functions import draws
from fairday.functions.numeric import sum_columns, lookup
from fairday.models import forests, isotonic, selection, spline_fits, splines, trees
from fairday.models.ensembles import BoostedRegressor, ForestClassifier
from fairday.models.learning import (
    BOOSTING,
    FOREST,
    SPLINE,
    fit_with_early_stopping,
    grow_forest,
    in_first_part,
    is_large,
    prepare_training_data,
    materialise_result,
    tree_settings,
    with_features,
)
from fairday.models.store import Member, load_components, save_members
from fairday.operators import classification
from fairday.operators.reshape import (
    with_pushdown_barrier,
    explode_variants,
    named,
    summarise,
)
from fairday.operators.splits import (
    SPLIT_SETTINGS,
    SplitSettings,
    stratified_split,
    with_permuted_columns,
)
from fairday.session import run_concurrently, materialize, get_shuffle_partitions
from fairday.sources.files import Folder

CANDIDATES = ("prior", "logistic", "tree", FOREST, BOOSTING)
PERMUTATIONS = 10
_FOLD_SAMPLING_STEP_DAYS = 10_000
_LOGITS = tuple(f"_logit_{category}" for category in CATEGORIES)

# A Newton step divides by the Hessian of the loss. These minimums (per row, and as a fraction per leaf) limit its size.
_MIN_HESSIAN = 1e-3
_MIN_LEAF_HESSIAN = 0.01


@dataclass(frozen=True)
class ClassifierSettings:
    """Training settings. Boosting stops before ``boosting_rounds`` if the validation loss stops improving.

    ``max_fold_days`` caps the labelled days used to train each cross-validation model; None means no limit.
    Every day is still scored, and the cap does not apply to the test model or the published model.
    """

    candidates: Sequence[str] = CANDIDATES
    split: SplitSettings = SPLIT_SETTINGS
    max_fold_days: int | None = 60_000
    tree_depth: int = 6
    forest_trees: int = 300
    forest_depth: int = 10
    boosting_rounds: int = 300
    boosting_depth: int = 5
    boosting_rate: float = 0.08


SETTINGS = ClassifierSettings()

# Softmax regression on spline features is as accurate as the best candidate and trains in seconds.
QUICK_SETTINGS = ClassifierSettings(candidates=(SPLINE,))


@dataclass(frozen=True)
class Classifier:
    """A fitted candidate model, with one isotonic curve per category if it is calibrated."""

    NAME: ClassVar = "category-classifier"
    TASK: ClassVar = "three-class classification"
    FEATURES: ClassVar = MEASURES

    family: str
    members: Sequence[Model | Member]
    curves: Sequence[Model] = ()

    def predict(self, days: DataFrame) -> DataFrame:
        """Add the three class probability columns."""
        scored, probs = {SPLINE: self._splined, BOOSTING: self._boosted}.get(
            self.family, self._averaged
        )(days)
        scored = with_pushdown_barrier(
            scored.select(
                *days.columns,
                *named(dict(zip(PROBABILITY_COLUMNS, probs, strict=True))),
            )
        )
        return _calibrate_probabilities(scored, self.curves) if self.curves else scored

    def _averaged(self, days: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Return ``days`` with each ensemble member's probabilities, and their mean per category."""
        scored = with_features(days, self.family)
        member_cols = [f"_member_{i}" for i in range(len(self.members))]
        for member, name in zip(self.members, member_cols, strict=True):
            scored = member.transform(scored).select(
                *scored.columns, vector_to_array("probability").alias(name)
            )
        return scored, [
            sum_columns(F.col(name)[i] for name in member_cols) / len(member_cols)
            for i in range(len(CATEGORIES))
        ]

    def _with_logits(self, days: DataFrame) -> DataFrame:
        coefficients = spline_fits.weights_and_intercepts(self.members[0])
        return splines.with_spline_values(
            days, dict(zip(_LOGITS, coefficients, strict=True))
        )

    def _splined(self, days: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Return ``days`` with the spline model's logits, and their softmax probabilities."""
        return self._with_logits(days), _softmax([F.col(logit) for logit in _LOGITS])

    def _boosted(self, days: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Return ``days`` with the boosters' corrections added to the spline logits, and their softmax probabilities."""
        scored = with_features(self._with_logits(days), BOOSTING)
        boosters = self.members[1:]
        for logit, booster in zip(_LOGITS, boosters, strict=True):
            scored = (
                booster.transform(scored)
                .withColumn(logit, F.col(logit) + F.col("prediction"))
                .drop("prediction")
            )
        return with_pushdown_barrier(scored.drop("features")), _softmax(
            [F.col(logit) for logit in _LOGITS]
        )

    def score(self, days: DataFrame) -> DataFrame:
        """Add the probabilities, the most probable ``category`` and its probability as ``confidence``."""
        prediction_cols = {
            "category": classification.most_probable_category(),
            "confidence": F.greatest(*PROBABILITY_COLUMNS),
        }
        return self.predict(days).withColumns(prediction_cols)

    def save(self, folder: Folder) -> dict:
        return {
            "family": self.family,
            "classes": CATEGORIES,
            "members": save_members(folder, "member", self.members),
            "curves": save_members(folder, "curve", self.curves),
        }

    @classmethod
    def load(cls, folder: Folder, state: dict) -> "Classifier":
        return cls(
            state["family"],
            *(load_components(folder, state[key]) for key in ("members", "curves")),
        )


def _softmax(logits: list[Column]) -> list[Column]:
    exp_logits = [F.exp(logit - F.greatest(*logits)) for logit in logits]
    return [value / sum_columns(exp_logits) for value in exp_logits]


def _calibrate_probabilities(scored: DataFrame, curves: Sequence[Model]) -> DataFrame:
    """Apply each category's calibration curve, then normalise the probabilities to sum to one."""
    columns = scored.columns
    for curve in curves:
        scored = curve.transform(scored)
    calibrated = [F.col(curve.getPredictionCol()) for curve in curves]
    normalised = (
        F.coalesce(
            F.try_divide(prob, sum_columns(calibrated)), F.lit(1 / len(calibrated))
        )
        for prob in calibrated
    )
    return scored.withColumns(
        dict(zip(PROBABILITY_COLUMNS, normalised, strict=True))
    ).select(columns)


def split_days(days: DataFrame, settings: ClassifierSettings = SETTINGS) -> DataFrame:
    """Assign each day a stratified ``fold`` (null for the test set) and prepare the result for training."""
    split = stratified_split(
        days.select(*DAY_KEY, *MEASURES, "label"), ["label"], settings.split
    )
    return prepare_training_data(materialise_result(split.drop("side"), days))


def _target_column() -> Column:
    unknown_label_error = F.raise_error(
        F.concat_ws(" ", F.lit("This label is no category:"), "label")
    )
    label_index = lookup(
        F.col("label"),
        {category: float(i) for i, category in enumerate(CATEGORIES)},
        unknown_label_error,
    )
    return label_index.alias(
        "target", metadata={"ml_attr": {"type": "nominal", "num_vals": len(CATEGORIES)}}
    )


def fit(
    family: str, days: DataFrame, settings: ClassifierSettings = SETTINGS
) -> Classifier:
    """Fit one model family on all of ``days``. Ensembles require input from :func:`prepare_training_data`."""
    if family == BOOSTING:
        return _fit_boosted(days, settings)
    train_df = with_features(days, family).select("*", _target_column())
    if family == FOREST:
        fit_forest = forests.grow if is_large(days) else grow_forest
        return Classifier(
            family,
            fit_forest(
                ForestClassifier, train_df, settings.forest_trees, settings.forest_depth
            ),
        )
    if family == SPLINE and is_large(days):
        return Classifier(
            family, [spline_fits.fit_softmax(days, _target_column(), len(CATEGORIES))]
        )
    if family in ("logistic", SPLINE):
        estimator = LogisticRegression(
            labelCol="target", family="multinomial", regParam=1 / days.count(), tol=1e-3
        )
    else:
        depth = {"prior": 0, "tree": settings.tree_depth}[family]
        estimator = DecisionTreeClassifier(**tree_settings(depth, leaf_days=20))
    return Classifier(family, [estimator.fit(train_df)])


def _fit_boosted(days: DataFrame, settings: ClassifierSettings) -> Classifier:
    """Boost a spline base model, fitting trees to each category's Newton step on the log loss, as in LogitBoost.

    MLlib's boosted classifier is binary only and cannot start from a base model: it would need about a hundred
    rounds, at one job per tree level, just to match the spline model's loss.
    """
    base_model = fit(SPLINE, days)
    is_large_input = is_large(days)
    scored = base_model.predict(days)
    if not is_large_input:
        scored = materialize(
            with_features(scored, BOOSTING).select(
                "features", "part", "label", *PROBABILITY_COLUMNS
            )
        )
    params = tree_settings(settings.boosting_depth, leaf_days=20) | {
        "maxIter": settings.boosting_rounds,
        "stepSize": settings.boosting_rate,
        "weightCol": "curvature",
        "minWeightFractionPerNode": _MIN_LEAF_HESSIAN,
    }

    def fit_booster(category: str, probability_col: str) -> Model | Member:
        prob = F.col(probability_col)
        hessian = F.greatest(prob * (1 - prob), F.lit(_MIN_HESSIAN))
        newton_step = (
            ((F.col("label") == category).cast("double") - prob)
            / hessian
            * (1 - 1 / len(CATEGORIES))
        )
        targets_df = scored.withColumns({"target": newton_step, "curvature": hessian})
        if is_large_input:
            train_count = days.where(~in_first_part()).count()
            return trees.fit(
                targets_df,
                train_count,
                MEASURES,
                [(F.col("target"), params)],
                in_first_part(),
            )[0]
        return fit_with_early_stopping(BoostedRegressor, targets_df, **params)

    fit_tasks = (
        partial(fit_booster, *args)
        for args in zip(CATEGORIES, PROBABILITY_COLUMNS, strict=True)
    )
    return Classifier(
        BOOSTING, [*base_model.members, *run_concurrently(days.sparkSession, fit_tasks)]
    )


def fit_quick(days: DataFrame) -> Classifier:
    """Fit a spline classifier, skipping model selection."""
    return fit(SPLINE, prepare_training_data(days.select(*DAY_KEY, *MEASURES, "label")))


def cross_validate(
    days: DataFrame, settings: ClassifierSettings = SETTINGS
) -> DataFrame:
    """Return each candidate's out-of-fold probabilities for the training set from :func:`split_days`."""
    train_df = days.where(F.isnotnull("fold"))
    fold_train_size = train_df.count() * (1 - 1 / settings.split.folds)
    max_train_size = settings.max_fold_days or math.inf
    is_sampled = (
        draws.uniform("fold sample", settings.split.seed, *DAY_KEY) * fold_train_size
        < max_train_size
    )
    # Prepare the sample again so the task count of each training step scales with the sample, not the full table.
    sample = prepare_training_data(train_df.where(is_sampled))
    return selection.out_of_fold(
        days, sample, fit, settings, ["label", *PROBABILITY_COLUMNS]
    )


def compare(out_of_fold: DataFrame) -> list[dict]:
    """Return each candidate's metrics averaged across folds, sorted by descending macro F1."""
    scores = summarise(
        classification.summary(out_of_fold, ["candidate", "fold"]),
        ["candidate"],
        accuracy=F.avg("accuracy"),
        macro_f1=F.avg("macro_f1"),
        macro_f1_std=F.stddev_pop("macro_f1"),
        log_loss=F.avg("log_loss"),
    )
    return selection.ranking(scores, "macro_f1", higher_is_better=True)


def fit_calibration_curves(out_of_fold: DataFrame) -> list[Model]:
    """Fit one isotonic curve per category, mapping a candidate's out-of-fold probability to the observed frequency."""
    pooled = materialize(isotonic.pooled_points(out_of_fold).hint("rebalance"))

    def fit_curve(category: str, probability_col: str) -> Model:
        points = pooled.where(F.col("category_no") == CATEGORIES.index(category))
        estimator = IsotonicRegression(
            featuresCol=probability_col,
            labelCol="share",
            weightCol="weight",
            predictionCol=f"_calibrated_{category}",
        )
        return estimator.fit(points.withColumnRenamed("probability", probability_col))

    fit_tasks = (
        partial(fit_curve, *args)
        for args in zip(CATEGORIES, PROBABILITY_COLUMNS, strict=True)
    )
    return run_concurrently(out_of_fold.sparkSession, fit_tasks)


@dataclass(frozen=True)
class CalibrationTrial:
    """Test set predictions (labelled by ``stage``) and log losses, before and after calibration."""

    scored: DataFrame
    loss_before: float
    loss_after: float

    @classmethod
    def run(
        cls, model: Classifier, curves: Sequence[Model], test_days: DataFrame
    ) -> "CalibrationTrial":
        before = materialise_result(
            model.predict(test_days).select("label", *PROBABILITY_COLUMNS), test_days
        )
        after = _calibrate_probabilities(before, curves)
        scored = before.withColumn("stage", F.lit("before")).unionByName(
            after.withColumn("stage", F.lit("after"))
        )
        losses = dict(
            classification.summary(scored, ["stage"])
            .select("stage", "log_loss")
            .collect()
        )
        return cls(scored, losses["before"], losses["after"])

    @property
    def adopted(self) -> bool:
        return self.loss_after < self.loss_before

    def uncalibrated(self) -> DataFrame:
        return self.scored.where(F.col("stage") == "before").drop("stage")

    def reliability(self) -> DataFrame:
        return classification.reliability(self.scored, ["stage"])


def score_with_challenger(
    model: Classifier, challenger: Classifier, days: DataFrame
) -> DataFrame:
    """Add the model's probabilities, and the challenger's predicted category as ``rival_category``."""
    return model.predict(
        challenger.score(days).select(
            *days.columns, F.col("category").alias("rival_category")
        )
    )


def permutation_importance(
    model: Classifier, days: DataFrame, repeats: int = PERMUTATIONS
) -> list[dict]:
    """Return the drop in macro F1 on ``days`` when each measure is permuted, largest drop first."""
    num_groups = math.ceil(days.count() / _FOLD_SAMPLING_STEP_DAYS) or 1
    permuted = with_permuted_columns(
        days, MEASURES, repeats, num_groups, keep=["label"]
    )
    variants = (
        {
            "measure": F.lit(permuted_measure),
            **{
                m: F.col(f"donor.{m}" if m == permuted_measure else m) for m in MEASURES
            },
        }
        for permuted_measure in MEASURES
    )
    baseline_df = days.select(
        F.lit(1).alias("repeat"), "label", F.lit("none").alias("measure"), *MEASURES
    )
    eval_df = explode_variants(permuted, ["repeat", "label"], variants).unionByName(
        baseline_df
    )
    if not is_large(days):
        # Small inputs have too few groups to parallelise well. Score large ones in place to avoid shuffling 40x the rows.
        eval_df = eval_df.repartition(
            get_shuffle_partitions(days.sparkSession), *MEASURES
        )
    scored = model.predict(eval_df)
    f1_by_repeat = classification.summary(scored, ["measure", "repeat"]).select(
        "measure", "repeat", "macro_f1"
    )
    return _importances_from_f1(
        f1_by_repeat.toPandas()
        .pivot(index="repeat", columns="measure", values="macro_f1")
        .ffill()
    )


def _importances_from_f1(f1: pd.DataFrame) -> list[dict]:
    """Compute ranked importances from macro F1 by repeat and permuted measure; ``none`` is the unpermuted baseline."""
    drops = f1[list(MEASURES)].rsub(f1["none"], axis=0)
    ranked_measures = sorted(
        MEASURES, key=lambda measure: (-drops[measure].mean(), measure)
    )
    return [
        {
            "measure": measure,
            "base_macro_f1": float(f1["none"].iloc[0]),
            "drops": drops[measure].tolist(),
            "importance_mean": float(drops[measure].mean()),
            "importance_std": float(drops[measure].std(ddof=0)),
            "rank_no": rank,
        }
        for rank, measure in enumerate(ranked_measures, start=1)
    ]
