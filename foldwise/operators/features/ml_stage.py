"""Feature preprocessing as a ``pyspark.ml`` pipeline stage."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame

from foldwise.operators.features.fitted import FittedFeatures
from foldwise.operators.features.preprocessor import Preprocessor


class FeatureEncoder(Estimator, HasOutputCol):
    """Fits a :class:`Preprocessor`. Requires explicit feature columns to prevent label leakage."""

    def __init__(self, preprocessor: Preprocessor, output: str = "features"):
        super().__init__()
        if (
            not preprocessor.numerical_features
            and not preprocessor.categorical_features
        ):
            raise ValueError("List the numerical or categorical features")
        self.preprocessor = preprocessor
        self._set(outputCol=output)

    def _fit(self, dataset: DataFrame) -> "FeatureEncoderModel":
        return FeatureEncoderModel(self.preprocessor.fit(dataset), self.getOutputCol())


class FeatureEncoderModel(Model, HasOutputCol, MLReadable, MLWritable):
    """Adds the feature vector to raw rows. Supports ML pipeline persistence."""

    def __init__(
        self, features: FittedFeatures | None = None, output: str = "features"
    ):
        super().__init__()
        self.features = features
        self._set(outputCol=output)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.features.transform(dataset, self.getOutputCol())

    def write(self) -> DefaultParamsWriter:
        """Return the writer used by ``save``."""
        return _FeatureEncoderModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return the reader used by ``load``."""
        return _FeatureEncoderModelReader(cls)


class _FeatureEncoderModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.features.save(self.sparkSession, path)


class _FeatureEncoderModelReader(DefaultParamsReader):
    def load(self, path: str) -> FeatureEncoderModel:
        model = super().load(path)
        model.features = FittedFeatures.load(self.sparkSession, path)
        return model
