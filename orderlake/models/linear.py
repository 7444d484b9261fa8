"""Linear and logistic regression with feature preprocessing and evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from orderlake.sources.scratch import materialize

log = logging.getLogger(__name__)

_MAX_CATEGORY_LEVELS = 2**31 - 1


@dataclass(frozen=True)
class LinearModel:
    """A model over categorical columns (``levels``) and bounded numeric SQL features (``numbers``).

    ``family`` is ``binomial`` for a probability and ``gaussian`` for a continuous target. Every
    level seen in training gets a coefficient, and unseen levels are ignored. Null numeric values
    are imputed as 0 with a missing indicator. With no training data the model predicts ``guess``.

    The ridge penalty is equivalent to ``prior_examples`` examples regardless of training set size,
    so a level's coefficient depends on its own examples rather than its relative frequency.
    """

    name: str
    family: str
    levels: Sequence[str]
    numbers: Mapping[str, str]
    guess: float
    prior_examples: float = 5.0

    def train(self, train_df: DataFrame, label: str, folder: str) -> None:
        """Fit the model on all of ``train_df`` and save it under ``folder``."""
        weighted_df = self._merged(
            self._measured(train_df, f"double({label}) AS label")
        )
        inputs = materialize(self._encoded(weighted_df, "label", "weight"))
        n_examples = inputs.agg(F.sum("weight")).first()[0]
        if not n_examples:
            log.warning(
                "no history for the %s model; it predicts %s", self.name, self.guess
            )
            inputs, n_examples = self._guessed(inputs), 1
        estimator = (
            LogisticRegression()
            if self._is_chance
            else LinearRegression(solver="l-bfgs")
        )
        # Per-example curvature is at most 0.25 for logistic loss, and 1 for squared loss.
        reg_param = self.prior_examples * (0.25 if self._is_chance else 1) / n_examples
        stages = [
            CountVectorizer(
                inputCol="levels",
                outputCol="indicators",
                vocabSize=_MAX_CATEGORY_LEVELS,
            ),
            VectorAssembler(
                inputCols=["indicators", *self._numbers], outputCol="features"
            ),
            estimator.setParams(
                weightCol="weight", regParam=reg_param, standardization=False
            ),
        ]
        Pipeline(stages=stages).fit(inputs).write().overwrite().save(
            f"{folder}/{self.name}"
        )

    def score(
        self, df: DataFrame, folder: str, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Return ``passthrough_cols`` and the ``prediction`` of the model saved in ``folder``."""
        model = PipelineModel.load(f"{folder}/{self.name}")
        inputs = self._encoded(self._measured(df, *passthrough_cols), *passthrough_cols)
        prediction = (
            vector_to_array("probability")[1] if self._is_chance else col("prediction")
        )
        return model.transform(inputs).select(
            *passthrough_cols, prediction.alias("prediction")
        )

    @property
    def _is_chance(self) -> bool:
        return self.family == "binomial"

    def _merged(self, examples: DataFrame) -> DataFrame:
        """Aggregate examples with identical features into weighted rows. The fit is unchanged."""
        label_keys = [col("label") > 0] if self._is_chance else []
        return examples.groupBy(*self.levels, *self._numbers, *label_keys).agg(
            count("*").alias("weight"), avg("label").alias("label")
        )

    def _guessed(self, inputs: DataFrame) -> DataFrame:
        """Build placeholder rows with constant features and a weighted mean label of ``guess``."""
        pairs = (
            [1, self.guess, 0, 1 - self.guess] if self._is_chance else [self.guess, 1]
        )
        return inputs.sparkSession.range(1).selectExpr(
            f"stack({len(pairs) // 2}, {', '.join(f'{x}D' for x in pairs)}) AS (label, weight)",
            "array('any') AS levels",
            *[f"0D AS {column}" for column in self._numbers],
        )

    @property
    def _numbers(self) -> list[str]:
        return [f"x_{name}" for name in self.numbers]

    def _measured(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        numeric_exprs = [
            f"double({sql}) AS x_{name}" for name, sql in self.numbers.items()
        ]
        return df.selectExpr(*passthrough_cols, *self.levels, *numeric_exprs)

    def _encoded(self, features_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        level_exprs = [f"concat_ws('=', '{name}', {name})" for name in self.levels]
        level_exprs += [
            f"nvl2({column}, NULL, 'no {column}')" for column in self._numbers
        ]
        return features_df.selectExpr(
            *passthrough_cols,
            f"array_compact(array({', '.join(level_exprs)})) AS levels",
            *[f"nvl({column}, 0) AS {column}" for column in self._numbers],
        )


def clamp_sql(expr: str, lower: float, upper: float) -> str:
    """Return SQL that clamps a value so outliers cannot dominate a fit. Nulls are preserved."""
    return f"nvl2({expr}, least(greatest({expr}, {lower}), {upper}), NULL)"


def area_under_roc(df: DataFrame, label_col: str, score: str) -> float:
    """Compute the ROC AUC of the ``score`` expression against the binary ``label_col``."""
    labeled_scores = df.select(
        col(label_col).cast("double").alias("label"),
        F.expr(score).cast("double").alias("score"),
    )
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
        labeled_scores.dropna()
    )
