"""MLlib tree ensembles that avoid eagerly creating a Python wrapper for every fitted tree.

PySpark evaluates a model's cached ``trees`` attribute whenever it lists the model's parameters,
which takes about 20,000 JVM calls for one forest. Plain properties are skipped.
"""

from pyspark.ml import classification, regression


def _with_lazy_trees(estimator_cls: type, model_cls: type) -> type:
    class Model(model_cls):
        @property
        def trees(self) -> list:
            return super().trees

    class Estimator(estimator_cls):
        def _create_model(self, java_model) -> Model:
            return Model(java_model)

    Model.__name__, Estimator.__name__ = model_cls.__name__, estimator_cls.__name__
    return Estimator


ForestClassifier = _with_lazy_trees(
    classification.RandomForestClassifier,
    classification.RandomForestClassificationModel,
)
ForestRegressor = _with_lazy_trees(
    regression.RandomForestRegressor, regression.RandomForestRegressionModel
)
BoostedRegressor = _with_lazy_trees(
    regression.GBTRegressor, regression.GBTRegressionModel
)
