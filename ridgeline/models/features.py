"""Feature pipeline from raw song lines to (label, features).

Stages: tokenize on commas (lower case, empty tokens dropped), check the
width and turn the tokens into doubles, shift the year into a label, and
pick feature positions.  Every custom stage holds only simple parameters and
is built from SQL expressions, so it saves, loads and runs inside
``CrossValidator`` like a built-in one.
"""

from __future__ import annotations

import base64

import pandas as pd
from pyspark import cloudpickle, keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import RegexTokenizer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.numbers import DECIMAL_TEXT

SONG_WIDTH = 13
YEAR_OFFSET = 1922.0


def tokenizer(input_col: str = "line", output_col: str = "tokens") -> RegexTokenizer:
    """Lower-case tokens split on commas, empty tokens dropped ("1,,2E3," gives [1, 2e3])."""
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=",", gaps=True,
                          toLowercase=True, minTokenLength=1)


class TokensToNumbers(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable,
                      DefaultParamsWritable):
    """String tokens to ``array<double>``; rows of another width or with a
    non-numeric token are dropped (see :func:`rejected_lines` to list them)."""

    width = Param(Params._dummy(), "width", "required number of tokens", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol="tokens", outputCol="values", width=SONG_WIDTH):
        super().__init__()
        self._setDefault(width=SONG_WIDTH)
        self._set(**self._input_kwargs)

    def numbers(self, dataset: DataFrame):
        tokens = F.col(self.getInputCol())
        ok = (F.size(tokens) == self.getOrDefault(self.width)) & F.forall(
            tokens, lambda t: F.trim(t).rlike(DECIMAL_TEXT)
            & (F.abs(F.trim(t).try_cast("double")) < F.lit(float("inf"))))
        return F.when(F.coalesce(ok, F.lit(False)),
                      F.transform(tokens, lambda t: F.trim(t).try_cast("double")))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (dataset.withColumn(self.getOutputCol(), self.numbers(dataset))
                .where(F.col(self.getOutputCol()).isNotNull()))


class LabelShift(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Label = value at position 0 minus an offset.

    With ``offset`` set, fitting learns nothing; with ``offset=None`` the
    offset is the smallest value seen by ``fit`` (one aggregate).
    """

    offset = Param(Params._dummy(), "offset", "fixed offset, or None to fit the minimum",
                   TypeConverters.identity)

    @keyword_only
    def __init__(self, inputCol="values", outputCol="label", offset=YEAR_OFFSET):
        super().__init__()
        self._setDefault(offset=YEAR_OFFSET)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "LabelShiftModel":
        offset = self.getOrDefault(self.offset)
        if offset is None:
            offset = dataset.agg(F.min(F.get(F.col(self.getInputCol()), 0))).first()[0]
            if offset is None:
                raise ValueError("cannot fit a label offset on empty input")
        model = LabelShiftModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol(),
                                fitted_offset=float(offset))
        return model


class LabelShiftModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    fitted_offset = Param(Params._dummy(), "fitted_offset", "offset subtracted", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCol="values", outputCol="label", fitted_offset=0.0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        off = self.getOrDefault(self.fitted_offset)
        return dataset.withColumn(self.getOutputCol(),
                                  F.get(F.col(self.getInputCol()), 0) - F.lit(off))


class PickPositions(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable,
                    DefaultParamsWritable):
    """Array of the values at zero-based ``indices``, in that order."""

    indices = Param(Params._dummy(), "indices", "zero-based positions", TypeConverters.toListInt)

    @keyword_only
    def __init__(self, inputCol="values", outputCol="features", indices=(1, 2, 3)):
        super().__init__()
        self._setDefault(indices=[1, 2, 3])
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        v = F.col(self.getInputCol())
        picked = F.array(*[F.get(v, i) for i in self.getOrDefault(self.indices)])
        return dataset.withColumn(self.getOutputCol(), picked)


class SqlTransformer(Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a column from a SQL expression held as a string parameter.

    It saves and loads because it stores text.  For a Python function, see
    ``FunctionStage``.
    """

    expression = Param(Params._dummy(), "expression", "SQL expression", TypeConverters.toString)

    @keyword_only
    def __init__(self, outputCol="out", expression="NULL"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), F.expr(self.getOrDefault(self.expression)))


class FunctionStage(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a column of doubles with the result of any Python function for each value of a column.

    The function takes a number, or a NumPy vector where the column holds
    arrays, and returns a number; NULL stays NULL.  It runs on Arrow batches.
    The stage stores the function itself, pickled, so it works after saving
    and loading.  As with any pickle, load stages only from a trusted source.
    Where the function can be written in SQL, ``SqlTransformer`` is faster.
    """

    function = Param(Params._dummy(), "function", "pickled function, as base64 text", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol="values", outputCol="out", function=None):
        super().__init__()
        given = dict(self._input_kwargs)
        if callable(given.get("function")):
            given["function"] = base64.b64encode(cloudpickle.dumps(given["function"])).decode()
        self._set(**{name: value for name, value in given.items() if value is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        function = cloudpickle.loads(base64.b64decode(self.getOrDefault(self.function)))

        @F.pandas_udf("double")
        def apply(values: pd.Series) -> pd.Series:
            return values.map(function, na_action="ignore").astype("float64")

        return dataset.withColumn(self.getOutputCol(), apply(F.col(self.getInputCol())))


class DropColumns(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Removes working columns; unknown names are ignored."""

    columns = Param(Params._dummy(), "columns", "columns to drop", TypeConverters.toListString)

    @keyword_only
    def __init__(self, columns=()):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*self.getOrDefault(self.columns))


def song_pipeline(indices=(1, 2, 3), offset: float | None = YEAR_OFFSET,
                  width: int = SONG_WIDTH) -> Pipeline:
    """Tokenize, check width, shift the label, pick features, drop working columns."""
    return Pipeline(stages=[
        tokenizer("line", "tokens"),
        TokensToNumbers(inputCol="tokens", outputCol="values", width=width),
        LabelShift(inputCol="values", outputCol="label", offset=offset),
        PickPositions(inputCol="values", outputCol="features", indices=list(indices)),
        DropColumns(columns=["tokens", "values", "line"]),
    ])


def fit_song_features(lines: DataFrame, indices=(1, 2, 3), offset: float | None = YEAR_OFFSET,
                      width: int = SONG_WIDTH) -> PipelineModel:
    """Fit the pipeline on training lines (source 'train') only."""
    return song_pipeline(indices, offset, width).fit(lines.where(F.col("source") == "train"))


def rejected_lines(lines: DataFrame, width: int = SONG_WIDTH) -> DataFrame:
    """Lines the pipeline rejects: wrong width or a non-numeric token."""
    tokens = tokenizer("line", "tokens").transform(lines)
    check = TokensToNumbers(inputCol="tokens", outputCol="values", width=width)
    return tokens.where(check.numbers(tokens).isNull()).select("line_id", "source", "line")


def polynomial_expansion(features, degree: int = 2):
    """Degree-two products without a constant, in ``PolynomialExpansion`` order.

    For (x, y, z): x, x², y, xy, y², z, xz, yz, z².
    """
    if degree != 2:
        raise ValueError("only degree 2 is supported by the expression form")
    return F.flatten(F.transform(
        F.sequence(F.lit(0), F.size(features) - 1),
        lambda j: F.concat(F.array(F.get(features, j)),
                           F.transform(F.slice(features, 1, j + 1), lambda xi: xi * F.get(features, j))),
    ))
