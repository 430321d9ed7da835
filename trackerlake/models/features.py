"""Shared model components: tokenization, a text classifier and per-repo or per-author corrections."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackerlake.scratch import materialize

# Number of hashed word features. Feature hashing keeps model size independent of vocabulary size.
HASHED_WORDS = 1 << 16


def extract_distinct_words(text: Column | str, prefix: str = "") -> Column:
    """Return the distinct lowercased letter sequences in the full text. Null text yields an empty array."""
    words = F.array_distinct(
        F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0)
    )
    return (
        F.transform(words, lambda word: F.concat(F.lit(prefix), word))
        if prefix
        else words
    )


def sigmoid(log_odds: Column | str) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(F.negative(log_odds)))


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on title and body words. The input must include the ``terms()`` column."""

    model: LogisticRegressionModel | None
    base_odds: float

    @staticmethod
    def terms() -> Column:
        """Extract the words of ``title`` and ``body``, prefixing title words so they get separate weights."""
        return F.concat(
            extract_distinct_words("title", prefix="title:"),
            extract_distinct_words("body"),
        ).alias("terms")

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        target: str,
        regularization: float,
        iterations: int = 15,
    ) -> "TextClassifier":
        """Fit on the boolean column ``target``. Fall back to the base rate unless both classes are present."""
        positives, negatives = training.agg(
            F.count_if(target), F.count_if(~F.col(target))
        ).first()
        model = None
        if positives and negatives:
            estimator = LogisticRegression(
                maxIter=iterations, regParam=regularization, labelCol="_target"
            )
            model = estimator.fit(
                _with_features(training).withColumn(
                    "_target", F.col(target).cast("double")
                )
            )
            model.setProbabilityCol("").setPredictionCol("")
        return cls(model, (positives + 1) / (negatives + 1))

    def with_log_odds(self, df: DataFrame) -> DataFrame:
        """Add a ``log_odds`` column for the positive class."""
        if self.model is None:
            return df.withColumn("log_odds", F.log(F.lit(self.base_odds)))
        scored = self.model.transform(_with_features(df))
        return scored.select(
            *df.columns, vector_to_array(F.col("rawPrediction"))[1].alias("log_odds")
        )


@dataclass(frozen=True)
class GroupEffect:
    """A model's bias correction for each value of a grouping column, such as the repo.

    The effects are stored in a DataFrame and applied with a join, so they scale to any number of groups.
    """

    column: str
    effects: DataFrame

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        column: str,
        residual: Column,
        weight: Column,
        prior_weight: float,
    ) -> "GroupEffect":
        """Average the residuals per group, with shrinkage toward 0 to limit the effect of small groups."""
        effect = F.sum(residual) / (F.sum(weight) + prior_weight)
        return cls(
            column, materialize(training.groupBy(column).agg(effect.alias("_effect")))
        )

    def correct(self, df: DataFrame, estimate_column: str) -> DataFrame:
        """Add each row's group effect to ``estimate_column``. Unseen and null groups get no correction."""
        joined = df.join(self.effects, self.column, "left")
        return joined.withColumn(
            estimate_column, F.col(estimate_column) + F.zeroifnull("_effect")
        ).drop("_effect")


def _with_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        numFeatures=HASHED_WORDS, binary=True, inputCol="terms", outputCol="features"
    ).transform(df)
