"""Train and apply a classifier using a time-based split of a crawl."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    isnotnull,
    lit,
    when,
)

from pagemill.scratch import scratch_folder


def fit_predict_by_cutoff(
    examples: DataFrame,
    cutoff: datetime,
    penalty: float,
    balanced: bool = False,
    max_iter: int = 15,
) -> DataFrame:
    """Fit a logistic regression on the labeled rows dated before `cutoff`, and apply it to all other rows.

    `examples` needs features, label (null if unknown) and warc_date, and is scanned several times. Adds
    predicted (the most likely label) and confidence (its probability). If the training set has one class,
    it is always predicted; if it is empty, both columns are null. `balanced` weights classes by inverse
    frequency.
    """
    is_train = coalesce(isnotnull("label") & (col("warc_date") < cutoff), lit(False))
    train_df = examples.where(is_train)
    holdout_df = examples.where(~is_train)
    label_counts = dict(sorted(train_df.groupBy("label").count().collect()))
    if len(label_counts) < 2:
        only_label = lit(next(iter(label_counts), None)).cast(
            examples.schema["label"].dataType
        )
        return holdout_df.withColumns(
            {"predicted": only_label, "confidence": when(only_label.isNotNull(), 1.0)}
        )

    labels = lit(list(label_counts))
    class_index = array_position(labels, col("label")).cast("int") - 1
    mean_count = sum(label_counts.values()) / len(label_counts)
    class_weights = lit(
        [mean_count / count if balanced else 1.0 for count in label_counts.values()]
    )
    estimator = LogisticRegression(
        labelCol="class_no",
        weightCol="weight",
        regParam=penalty,
        maxIter=max_iter,
        standardization=False,
    )
    # Save and reload the model to drop its training summary, which holds a reference to the session.
    model_path = scratch_folder(examples.sparkSession, "model")
    estimator.fit(
        train_df.withColumns(
            {"class_no": class_index, "weight": class_weights[class_index]}
        )
    ).save(model_path)
    model = LogisticRegressionModel.load(model_path)
    return model.transform(holdout_df).select(
        *holdout_df.columns,
        labels[col("prediction").cast("int")].alias("predicted"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )
