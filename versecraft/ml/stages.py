"""Pipeline stages of the genre classifier that save and load with the model.

Each stage wraps one column expression from :mod:`versecraft.functions`, keeps
all input columns, and persists its parameters through MLlib's default
params writer, so a saved ``PipelineModel`` reloads in another process as long
as ``versecraft`` is importable there.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versecraft.functions import labels as L
from versecraft.functions import text as T
from versecraft.functions.stem import stem_tokens
from versecraft.operators.prepare import english_stop_words
from versecraft.session import ship_package


class TextStage(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """A column-to-column stage; subclasses define :meth:`expression`."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, inputCol=None, outputCol=None):
        return self._set(**self._input_kwargs)

    def expression(self, c):
        raise NotImplementedError

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), self.expression(F.col(self.getInputCol())))


class Cleanser(TextStage):
    """Cleansed text; rows without text are dropped (they cannot be scored)."""

    def expression(self, c):
        return T.cleanse(c)

    def _transform(self, df: DataFrame) -> DataFrame:
        return super()._transform(df.filter(F.col(self.getInputCol()).isNotNull()))


class TokenSplitter(TextStage):
    """Lower-cased tokens split at each ASCII white-space character."""

    def expression(self, c):
        return T.tokenize(c)


class StopWordFilter(TextStage):
    """Tokens without stop words (ignoring case); order and repeats kept."""

    stopWords = Param(Params._dummy(), "stopWords", "words to drop", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, stopWords=None):
        super(TextStage, self).__init__()
        self._set(**self._input_kwargs)

    def expression(self, c):
        words = self.getOrDefault(self.stopWords) if self.isDefined(self.stopWords) else None
        return T.remove_words(c, words or english_stop_words())


class Stemmer(TextStage):
    """Porter2 stems of the tokens (Arrow-batched UDF)."""

    def expression(self, c):
        return stem_tokens(c)

    def _transform(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        return super()._transform(df)


class _HasLabels(Params):
    labels = Param(
        Params._dummy(), "labels", "genre names; the index is the label id",
        typeConverter=TypeConverters.toListString,
    )
    unknown = Param(Params._dummy(), "unknown", "name unmatched genres map to", typeConverter=TypeConverters.toString)

    def getLabels(self) -> list[str]:
        return self.getOrDefault(self.labels)


class GenreEncoder(Transformer, HasInputCol, HasOutputCol, _HasLabels, DefaultParamsReadable, DefaultParamsWritable):
    """Label id of a genre name; passes rows through when there is no genre column."""

    @keyword_only
    def __init__(self, inputCol="genre", outputCol="label", labels=None, unknown=L.UNKNOWN):
        super().__init__()
        self._setDefault(inputCol="genre", outputCol="label", labels=list(L.GENRES), unknown=L.UNKNOWN)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        if self.getInputCol() not in df.columns:
            return df
        labels = self.getLabels()
        code = L.encode_label(self.getInputCol(), labels, self.getOrDefault(self.unknown))
        return df.withColumn(self.getOutputCol(), code.cast("double"))


class GenreDecoder(Transformer, HasInputCol, HasOutputCol, _HasLabels, DefaultParamsReadable, DefaultParamsWritable):
    """Genre name of the predicted label id (NULL outside the label list)."""

    @keyword_only
    def __init__(self, inputCol="prediction", outputCol="predicted_genre", labels=None, unknown=L.UNKNOWN):
        super().__init__()
        self._setDefault(
            inputCol="prediction", outputCol="predicted_genre", labels=list(L.GENRES), unknown=L.UNKNOWN
        )
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), L.decode_label(self.getInputCol(), self.getLabels()))


def preparation_stages(labels: list[str], text_col: str = "lyrics", genre_col: str = "genre") -> list:
    """Label encoding and text preparation: genre -> label, text -> stems."""
    return [
        GenreEncoder(inputCol=genre_col, outputCol="label", labels=labels),
        Cleanser(inputCol=text_col, outputCol="cleaned"),
        TokenSplitter(inputCol="cleaned", outputCol="tokens"),
        StopWordFilter(inputCol="tokens", outputCol="filtered", stopWords=english_stop_words()),
        Stemmer(inputCol="filtered", outputCol="stems"),
    ]
